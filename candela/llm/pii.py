"""Format-preserving pseudonyms for personal data and secrets.

Card numbers, phone numbers, national ids, bank accounts, network addresses,
dates of birth, e-mail names and credentials are found by pattern and
validated (check digits, number ranges, the calendar).  Each is then replaced
by another value of the same format: the value's rank among all values of its
format goes through a keyed Feistel permutation.  Equal values get equal
pseudonyms in all documents, different values different ones, and text around
them stays as it is.
"""

from __future__ import annotations

import datetime as dt
import re
import string
from collections.abc import Callable
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
HEX = {False: "0123456789abcdef", True: "0123456789ABCDEF"}
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def feistel(x: int, bits: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below 2 ** (2 * bits), or its inverse."""
    mask, left, right = (1 << bits) - 1, x >> bits, x & ((1 << bits) - 1)
    for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
        seen = left if back else right
        mixed = blake2b(f"{tweak}/{i}/{seen}".encode(), key=key, digest_size=bits // 8 + 8).digest()
        mixed = int.from_bytes(mixed, "big") & mask
        left, right = (right ^ mixed, left) if back else (right, left ^ mixed)
    return left << bits | right


def permute(x: int, size: int, key: bytes, tweak: str) -> int:
    """Another number below ``size``; a permutation that leaves no number in its place (for ``size`` over 1).

    Steps outside the range are walked on until they fall inside.  A plain
    permutation may map a value to itself, which would leave it readable; so
    the value goes to its place in the permuted order, one place on, and back.
    """
    bits = max(1, (size - 1).bit_length() + 1 >> 1)

    def walk(v: int, back: bool) -> int:
        v = feistel(v, bits, key, tweak, back)
        while v >= size:
            v = feistel(v, bits, key, tweak, back)
        return v

    return walk((walk(x, False) + 1) % size, True)


def permute_characters(value: str, key: bytes, tweak: str) -> str:
    """``value`` with letters and digits replaced within their alphabets; other characters stay."""
    letters = [c for c in value if c.isascii() and c.isalnum()]
    for upper in (False, True):
        if len(letters) >= 12 and not value.isdigit() and all(c in HEX[upper] for c in letters):
            sets = [HEX[upper]] * len(letters)
            break
    else:
        sets = [next(s for s in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in s) for c in letters]
    x, size = 0, 1
    for c, s in zip(letters, sets, strict=True):
        x, size = x * len(s) + s.index(c), size * len(s)
    if size == 1:
        return value
    x = permute(x, size, key, f"{tweak}/{len(letters)}")
    new = []
    for s in reversed(sets):
        x, at = divmod(x, len(s))
        new.append(s[at])
    return "".join(new.pop() if c.isascii() and c.isalnum() else c for c in value)


def check_digit(digits: str) -> str:
    """The Luhn check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def like(template: str, characters: str) -> str:
    """``characters`` with the separators of ``template``."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in template)


def card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = permute_characters(digits[:-1], key, "card")
    return like(value, new + check_digit(new))


def account(value: str, key: bytes) -> str | None:
    plain = value.replace(" ", "")

    def rest(s: str) -> int:
        return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97

    if not 15 <= len(plain) <= 34 or rest(plain) != 1:
        return None
    new = permute_characters(plain[4:], key, "account")
    return like(value, f"{plain[:2]}{98 - rest(plain[:2] + '00' + new):02d}{new}")


def address(value: str, key: bytes) -> str | None:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255 or any(p != str(int(p)) for p in value.split(".")):
        return None
    x = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address")
    return ".".join(map(str, x.to_bytes(4, "big")))


def date(value: str, key: bytes) -> str | None:
    sign, parts = re.search(r"\D", value)[0], re.split(r"\D", value)
    # Where month and day could be read either way, a slash puts the month first.
    order = "ymd" if len(parts[0]) == 4 else "mdy" if sign == "/" and int(parts[0]) <= 12 else "dmy"
    read = dict(zip(order, map(int, parts), strict=True))
    try:
        day = dt.date(read["y"], read["m"], read["d"]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    while True:
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        new = dt.date.fromordinal(day)
        if not (order == "dmy" and sign == "/" and new.day <= 12):  # else it would be read the other way
            return sign.join(new.strftime({"y": "%Y", "m": "%m", "d": "%d"}[c]) for c in order)


def phone(value: str, key: bytes) -> str | None:
    code = re.match(r"\+\d{1,3}(?=[ (.-])|\+\d\d|", value)[0]
    rest = value[len(code) :]
    return code + permute_characters(rest, key, "phone") if 7 <= sum(c.isdigit() for c in value) <= 15 else None


def national_id(value: str, key: bytes) -> str | None:
    area, group, serial = value.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    x = (int(area) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    x = permute(x, 900 * 99 * 9999, key, "national id")
    while x // (99 * 9999) in (0, 666):  # areas that are never given out
        x = permute(x, 900 * 99 * 9999, key, "national id")
    x, serial = divmod(x, 9999)
    area, group = divmod(x, 99)
    return f"{area:03d}-{group + 1:02d}-{serial + 1:04d}"


def email(value: str, key: bytes) -> str | None:
    name, _, host = value.rpartition("@")
    new = permute_characters(name, key, "email")
    return None if new == name else f"{new}@{host}"


NUMBERS = re.compile(
    r"""(?<![\w.+])(?:
    (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})
    |(?P<address>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})
    |(?P<date>(?:19|20)\d\d([-/.])\d\d\4\d\d|\d\d([-/.])\d\d\5(?:19|20)\d\d)
    |(?P<national_id>\d{3}-\d\d-\d{4})
    |(?P<card>\d{13,19}|\d{4}([ -])\d{4}\8\d{4}\8\d{1,7}|\d{4}([ -])\d{6}\9\d{5})
    )(?!\w)(?!\.\d)""",
    re.VERBOSE | re.ASCII,
)
EMAILS = re.compile(r"(?<![\w.+%-])[\w.+%-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+")
ACCOUNTS = re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# What is assigned to a name that stands for a credential.
CREDENTIALS = re.compile(
    r"(?<=[=:])(?P<gap>\s{0,4}[\"']?)(?P<value>[A-Za-z0-9_+/.~-]{8,}={0,2})"
)
CREDENTIAL_NAME = re.compile(
    r"(?:token|password|passwd|pwd|secret|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|auth)[\"']?\s{0,4}[=:]$", re.IGNORECASE
)
KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "phone": phone, "address": address, "date": date, "national_id": national_id, "card": card,
}


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, list[str]]:
    """``text`` with pseudonyms, and the kind of each value replaced."""
    found: list[str] = []
    if not text:
        return text, found

    def replaced(kind: str, make: Callable[[str, bytes], str | None]) -> Callable[[re.Match], str]:
        def put(m: re.Match) -> str:
            new = make(m[0], key)
            if new is None:
                return m[0]
            found.append(kind)
            return new

        return put

    def credential(m: re.Match) -> str:
        if not CREDENTIAL_NAME.search(text, max(0, m.start() - 32), m.start()):
            return m[0]
        found.append("credential")
        return m["gap"] + permute_characters(m["value"], key, "credential")

    if "=" in text or ":" in text:
        text = CREDENTIALS.sub(credential, text)
    if "@" in text:
        text = EMAILS.sub(replaced("email", email), text)
    if re.search(r"[0-9][^a-z]{5}", text):
        text = ACCOUNTS.sub(replaced("account", account), text)
        text = NUMBERS.sub(lambda m: replaced(m.lastgroup, KINDS[m.lastgroup])(m), text)
    return text, found


def pseudonyms(text: Column, key: str) -> Column:
    """A struct of the text with pseudonyms and the kinds replaced, in no fixed order."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, kinds array<string>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, secret) for t in texts], columns=["text", "kinds"])

    return replace(text)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; all other columns and all rows stay.

    Null and empty texts stay as they are.  The length of a text in characters
    does not change unless a network address in it gets longer or shorter.
    """
    return docs.withColumn("text", pseudonyms(F.col("text"), key)["text"])
