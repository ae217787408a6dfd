"""Replace personal data with keyed surrogates of the same type.

E-mail addresses, phone, card, account and social security numbers, IP addresses, secrets
and names after a form of address are found by pattern.  Each is replaced by another value
of the same format: digits stay digits, letters keep their case and script, cards
keep their leading digit and a valid check digit, a first name keeps its gender.  Numbers are
compared without spaces and punctuation, so spelling makes no difference.  Each part of a name that
was found once is replaced wherever it stands in the text.

Ordinary numbers are left alone: cards and accounts need a valid check digit, and a phone number begins
with a plus sign or zero, has brackets, or follows a word that announces it.

The replacement is a keyed permutation of all values of a format.  So the same
entity gets the same surrogate in every document (coreference), two entities never
share one (distinctness), and none keeps its own value, without any table of
entities that would grow with the corpus.  Values that fail the format's check are
skipped by walking on along the permutation, which keeps it one to one.

Null texts stay null; texts without personal data stay as they are.  Bytes that are not
valid UTF-8 become replacement characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: First names by script and gender; a name is replaced by another of its own list.
FIRST_NAMES = {
    ("latin", "female"): "Alice Anna Carla Clara Elena Emma Greta Helen Ines Julia Laura Lucia Maria Marta Nina Olivia Paula Rosa Sofia Sophie",
    ("latin", "male"): "Adam Antonio Bruno Carlos David Emil Felix George Hugo Jacob James John Juan Karl Louis Marco Oscar Paul Peter Thomas",
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга София Юлия",
    ("cyrillic", "male"): "Андрей Борис Виктор Иван Кирилл Максим Олег Павел Роман Сергей",
}

#: Surnames by script.
SURNAMES = {
    "latin": "Brown Clark Davis Dubois Fischer Garcia Jansen Johnson Larsen Lopez Miller Moreau Novak Rossi Schneider Smith Taylor Weber Wilson",
    "cyrillic": "Волков Иванов Кузнецов Лебедев Морозов Новиков Петров Попов Смирнов Соколов",
}

#: Words that announce a phone number.
PHONE_WORDS = "tel telephone phone call fax mobile cell telefon handy téléphone teléfono móvil тел телефон"

#: Forms of address that come before a name.
TITLES = "Mr Mrs Ms Miss Dr Doctor Prof Professor Herr Frau Señor Señora Monsieur Madame Mme Mlle Господин Госпожа Доктор Профессор"

#: Small words inside a name; they stay.
PARTICLES = "von van der den zu de del la di da dos du le"

#: Runs of letters whose members may stand for each other, so that script and case stay.
ALPHABETS = [
    "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "áàâäãåçéèêëíìîïñóòôöõúùûü", "ÁÀÂÄÃÅÇÉÈÊËÍÌÎÏÑÓÒÔÖÕÚÙÛÜ",
]
_PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
_OCTETS = [range(10), range(10, 100), range(100, 256)]
_OCTET_PLACE = {str(n): ([*map(str, same_length)], i) for same_length in _OCTETS for i, n in enumerate(same_length)}
_HEX = "0123456789abcdef"
_HEX_PLACE = {c: (_HEX, i) for i, c in enumerate(_HEX)}
_NAME_PLACE = {n: (v.split(), i) for v in [*FIRST_NAMES.values(), *SURNAMES.values()] for i, n in enumerate(v.split())}
_SOUNDS = [s for vowels in ("aeiouy", "аеиоуыэюя") for a in ALPHABETS if vowels[0] in a for s in (vowels, "".join(c for c in a if c not in vowels))]
#: Vowels for vowels and consonants for consonants, so that a made-up name can be spoken.
_SOUND_PLACE = _PLACE | {c: (a, i) for s in _SOUNDS for a in (s, s.upper()) for i, c in enumerate(a)}

_CAPITAL = rf"[^\W\d_{''.join(c for c in map(chr, range(0x10000)) if c.islower() and c.isalpha())}]"
_LETTER = r"[^\W\d_]"
_NAME = rf"(?:{_CAPITAL}{_LETTER}*(?:[-'’]{_CAPITAL}{_LETTER}+)+|{_CAPITAL}{_LETTER}+|{_CAPITAL}\.)"
_PARTICLE = rf"(?:{'|'.join(PARTICLES.split())})"
_TITLE = rf"(?:{'|'.join(TITLES.split())})\b\.?"
_GAP = r"[ ./\u00a0\u202f-]"
_PATTERN = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}(?![\w-]))"
    r"|(?P<key>\bAKIA[0-9A-Z]{16}\b)"
    r"|(?i:\b(?:password|passwd|pwd|token|secret|api_?key)\b[\"']?\s*[=:]\s*)[\"']?(?P<secret>[^\s\"']{8,})"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\d]|\.\d))"
    r"|(?P<ipv6>(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-]))"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d]|-\d))"
    r"|(?P<phone>(?<![\w+])(?:"
    rf"\+\d(?:{_GAP}?\(?\d\)?){{7,14}}"  # international
    rf"|0[1-9](?:{_GAP}\d\d){{4}}"  # in pairs, as in France
    r"|(?:\(\d{2,4}\)[ .-]?|0\d{1,3}[ ./-])\d{3,4}[ .-]?\d{3,4}"
    r")(?![\w]))"
    rf"|(?i:\b(?:{'|'.join(PHONE_WORDS.split())})\b[.:]{{0,2}} ?)(?P<announced>\d{{2,4}}[ .-]?\d{{3,4}}[ .-]?\d{{3,4}}(?!\w))"
)
_TITLED = re.compile(rf"\b{_TITLE}(?: {_TITLE})* (?P<name>(?:{_PARTICLE} )*{_NAME}(?: (?:{_PARTICLE} )*{_NAME})*)")
#: Every pattern but names and keys needs one of these.
_HINT = re.compile(r"[0-9@=:]")


def _number(places: list[tuple], start: int, end: int) -> tuple[int, int]:
    value, size = 0, 1
    for alphabet, i in places[start:end]:
        value, size = value * len(alphabet) + i, size * len(alphabet)
    return value, size


def _encrypt(key: bytes, sizes: tuple[int, int], pair: tuple[int, int], rounds: range) -> tuple[int, int]:
    """A Feistel network over a pair of mixed-radix numbers; the rounds backwards undo it."""
    values = list(pair)
    sign = 1 if rounds.step > 0 else -1
    for r in rounds:
        mask = int.from_bytes(hashlib.blake2b(f"{r}:{values[1 - r % 2]}:{sizes}".encode(), key=key, digest_size=32).digest(), "big")
        values[r % 2] = (values[r % 2] + sign * mask) % sizes[r % 2]
    return values[0], values[1]


def permute(places: list[tuple], key: bytes) -> list[tuple]:
    """The value after this one in a secret cycle through all values of the same format."""
    half = len(places) // 2
    (left, left_size), (right, right_size) = _number(places, 0, half), _number(places, half, len(places))
    a, b = _encrypt(key, (left_size, right_size), (left, right), range(8))
    following = (a * right_size + b + 1) % (left_size * right_size)
    values = _encrypt(key, (left_size, right_size), divmod(following, right_size), range(7, -1, -1))
    out = []
    for value, part in zip(values, (places[:half], places[half:]), strict=True):
        digits = []
        for alphabet, _ in reversed(part):
            value, i = divmod(value, len(alphabet))
            digits.append((alphabet, i))
        out += reversed(digits)
    return out


def _replace(text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True, place: dict = _PLACE) -> str:
    """Permute the characters that have a place; the others stay where they are."""
    at = [i for i, c in enumerate(text) if c in place]
    if not at:
        return text
    format_key = hashlib.blake2b("".join("\0" if c in place else c for c in text).encode(), key=key, digest_size=32).digest()
    places, out = [place[text[i]] for i in at], list(text)
    while True:
        places = permute(places, format_key)
        for i, (alphabet, j) in zip(at, places, strict=True):
            out[i] = alphabet[j]
        if valid(found := "".join(out)):
            return found


#: Country codes of one or two digits; all others have three.
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def _replace_digits(text: str, key: bytes, keep: int, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permute all digits but the first ``keep``, whatever stands between them."""
    at = [i for i, c in enumerate(text) if c in ALPHABETS[0]]
    digits = "".join(text[i] for i in at)
    out = list(text)
    for i, c in zip(at, digits[:keep] + _replace(digits[keep:], key, lambda rest: valid(digits[:keep] + rest)), strict=True):
        out[i] = c
    return "".join(out)


def _check_digits(country: str, account: str) -> str:
    """The two digits that make an international account number valid."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def valid_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return text[2:4] == _check_digits(text[:2], text[4:])


def _replace_iban(text: str, key: bytes) -> str:
    compact = text.replace(" ", "")
    account = _replace(compact[4:], key)
    letters = iter(compact[:2] + _check_digits(compact[:2], account) + account)
    return "".join(c if c == " " else next(letters) for c in text)


def luhn(text: str) -> bool:
    """Whether the digits end in a valid check digit."""
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


@lru_cache(100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "email":
        name, _, ending = text.rpartition(".")
        return f"{_replace(name, key)}.{ending}"
    if kind == "card":
        return _replace_digits(text, key, 1, luhn)
    if kind == "ip":
        return ".".join(octets[i] for octets, i in permute([_OCTET_PLACE[part] for part in text.split(".")], key))
    if kind == "phone":
        country = _COUNTRY.match(re.sub(r"\D", "", text)) if text[0] == "+" else None
        return _replace_digits(text, key, len(country[0]) if country else int(text[0] == "0"))
    if kind == "iban":
        return _replace_iban(text, key)
    if kind == "ipv6":
        return _replace(text.lower(), key, place=_HEX_PLACE)
    if kind == "key":
        return text[:4] + _replace(text[4:], key)
    if kind == "secret" and set(text) <= set(_HEX):
        return _replace(text, key, place=_HEX_PLACE)
    if kind == "secret":
        return _replace(text, key, lambda other: not set(other) <= set(_HEX))
    if kind == "name" and text in _NAME_PLACE:
        names, i = permute([_NAME_PLACE[text]], key)[0]
        return names[i]
    if kind == "name":
        return _replace(text, key, lambda other: other not in _NAME_PLACE, _SOUND_PLACE)
    return _replace(text, key)


#: What a match of these kinds has to fulfil besides.
_CHECKS = {"card": luhn, "iban": valid_iban}


def _replace_names(text: str, key: bytes) -> tuple[str, int]:
    """Replace the names behind forms of address, and their parts wherever else they stand."""
    particles = set(PARTICLES.split())
    parts = {p for m in _TITLED.finditer(text) for p in m["name"].split(" ")} - particles
    if not parts:
        return text, 0
    alone = sorted((re.escape(p) for p in parts if not p.endswith(".")), key=len, reverse=True)
    anywhere = re.compile(rf"{_TITLED.pattern}|(?<!\w)(?P<part>{'|'.join(alone) or '(?!)'})(?!\w)")

    def swap(match: re.Match) -> str:
        name = match["name"] or match["part"]
        other = " ".join(p if p in particles else surrogate("name", p, key) for p in name.split(" "))
        return match[0][: len(match[0]) - len(name)] + other

    return anywhere.subn(swap, text)


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with every entity replaced, and how many there were."""
    found = 0

    def swap(match: re.Match) -> str:
        nonlocal found
        kind = match.lastgroup
        if kind in _CHECKS and not _CHECKS[kind](match[kind]):
            return match[0]
        found += 1
        start, end = match.start(kind) - match.start(), match.end(kind) - match.start()
        return match[0][:start] + surrogate("phone" if kind == "announced" else kind, match[kind], key) + match[0][end:]

    if _HINT.search(text) or "AKIA" in text:
        text = _PATTERN.sub(swap, text)
    text, names = _replace_names(text, key)
    return text, found + names


def pseudonymise(text: Column | str, key: str) -> Column:
    """A struct per whole text: ``text`` with surrogates in place of personal data, and ``n_replaced``."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("text string, n_replaced bigint")
    def replaced(column: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, max(len(column), 1), 256):  # few texts at a time as Python strings
            rows = [(None, 0) if t is None else replace_entities(t.decode("utf-8", "replace"), secret) for t in column.slice(at, 256).cast(pa.binary()).to_pylist()]
            parts.append(pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64())], ["text", "n_replaced"]))
        return pa.concat_arrays(parts)

    return replaced(text)
