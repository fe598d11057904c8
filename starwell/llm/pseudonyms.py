"""Pseudonyms for personal data that keep its format and stay linked across documents.

Card numbers, telephone numbers, IBANs, IP addresses, dates and the names in e-mail addresses are validated and
then permuted within their format by a keyed Feistel network: a card number becomes another valid card
number, a date another date of the same length, and a letter another one of its script. Equal values get equal pseudonyms everywhere, and different values different
ones. Without the key the originals cannot be told. Telephone numbers are linked with and without their
country code. Dates with slashes are read day first, or month first where only that is a date, and stay so.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# The name in an address has 64 characters at most. Groups repeat possessively, since Java's regular
# expressions would otherwise go one call deeper for each part of a long host.
EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
# Country codes by the number of digits that follow them: ten, nine, or several lengths.
TEN, NINE = "1|7|44|52|91", "27|3[134]|4[18]|61|351"
OTHER = (
    r"2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69]\d|3[578]\d|42\d|5[09]\d|6[789]\d|8[058]\d|9[679]\d"
)
_NEXT = r"(?:[ ./()-]{0,2}\d)"
NATIONAL = r"(?:\(\d{3}\) ?|[2-9](?<![\p{L}\p{N}.+-].)\d\d[ .-]|1(?<![\p{L}\p{N}.+-].)[ .-]\(?\d{3}\)?[ .-])\d{3}[ .-]\d{4}"
PHONE = (
    r"(?:\+(?:\d{1,3} ?\(\d{3}\) ?\d{3}[ -]\d{4}|"
    rf"(?:{TEN})(?: ?\(0\))?{_NEXT}{{10}}|(?:{NINE})(?: ?\(0\))?{_NEXT}{{9}}|(?:{OTHER})(?: ?\(0\))?{_NEXT}{{6,10}}\d)(?!\d)|"
    rf"{NATIONAL}(?![\p{{L}}\p{{N}}]|[.-]\d))"
)
# The digits of a telephone number that stay: the country code, and a zero that is dialled only at home.
COUNTRY = rf"^(?:\+(?:\d{{1,3}}(?= ?\()|{TEN}|{NINE}|{OTHER})(?: ?\(0\))?|1(?=[ .-]))"
NUMBER = (
    r"\d(?<![\p{L}\p{N}.-]\d)(?:"
    r"\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4}|"  # dates: 2024-05-31, 31.5.2024, 31/05/2024
    r"\d{0,2}(?:\.\d{1,3}){3}|"  # IP addresses
    r"(?:[ -]?\d){12,18}"  # card numbers
    r")(?![\p{L}\p{N}]|[.-]\d)"
)
IBAN = r"[A-Z](?<![\p{L}\p{N}].)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
PATTERN = f"{PHONE}|{NUMBER}|{IBAN}|{EMAIL}"
FIRST_YEAR, LAST_YEAR = 1800, 2199
# Dates change places with dates whose day lies in the same range, so that lengths stay and a day above 12 stays one.
DAY_RANGES = ((1, 9), (10, 12), (13, 28), (29, 30), (31, 31))
KINDS = ("card", "phone", "iban", "ip", "date", "email")
# Runs of letters that change places with each other, by their first and last: Latin, Greek, Cyrillic, Armenian, Hebrew,
# Arabic, Devanagari, Thai, Georgian, Hiragana, Katakana, Chinese and Korean. Capitals follow their small letters.
ALPHABETS = ("az", "àö", "øþ", "āķ", "ĺň", "ŋž", "αρ", "σώ", "ая", "ѐџ", "աֆ", "את", "بغ", "في", "अह", "กฮ", "აჰ", "ぁゖ", "ァヺ", "一鿿", "가힣")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(values: Column, sizes: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of arrays whose i-th value lies from 0 to below the i-th of ``sizes``.

    In each round one half is shifted by a keyed hash of the other, and the halves change places.
    """
    half = F.floor(F.size(values) / 2).cast("int")
    rest = F.size(values) - half
    part = lambda x, first, n: F.slice(x, first, n).cast("array<long>")
    start = F.struct(part(values, F.lit(1), half).alias("a"), part(sizes, F.lit(1), half).alias("m"),
                     part(values, half + 1, rest).alias("b"), part(sizes, half + 1, rest).alias("n"))

    def one_round(state: Column, number: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), kind, number.cast("string"), F.array_join(state["a"].cast("array<string>"), ","))
        shift = lambda i: F.conv(F.substring(F.sha2(F.concat_ws("|", seed, i.cast("string")), 256), 1, 12), 16, 10).cast("long")
        moved = F.transform(state["b"], lambda b, i: (b + shift(i)) % F.get(state["n"], i))
        return F.struct(moved.alias("a"), state["n"].alias("m"), state["a"].alias("b"), state["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda s: F.concat(s["a"], s["b"]))


def _digits(value: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(value, r"[^0-9]", ""), ""), lambda c: c != "").cast("array<long>")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum; ``doubled`` is the distance from the end, odd or even, of the digits that count double."""
    return F.aggregate(
        F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == doubled, (d * 2) % 10 + F.floor(d / 5)).otherwise(d)),
        F.lit(0).cast("long"), lambda total, d: total + d)


def _fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced, in order, by ``digits``."""
    chars = F.split(template, "")
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    put = lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["text"], F.get(digits, s["used"]).cast("string")).alias("text"), (s["used"] + 1).alias("used"))
                              ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["used"].alias("used")))
    return F.aggregate(chars, state, put, lambda s: s["text"])


def _date(value: Column) -> Column:
    parts = F.split(value, r"[./-]")
    iso = value.rlike(r"^\d{4}-")
    year, month, day = F.when(iso, parts[0]).otherwise(parts[2]), parts[1], F.when(iso, parts[2]).otherwise(parts[0])
    read = lambda m, d: F.try_to_date(F.concat_ws("-", year, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    return F.coalesce(read(month, day), F.when(value.contains("/"), read(day, month)))


def _month_first(value: Column) -> Column:
    """Whether a valid date with slashes has its month first, which shows where the second number is above 12."""
    return value.contains("/") & (F.split(value, "/")[1].cast("int") > 12)


def _places(date: Column) -> Column:
    """The years, months and days that can take the place of those of a date (year, month, day)."""
    year, month, day = date["year"], date["month"], date["day"]
    numbers = lambda first, last: F.sequence(F.lit(first), F.lit(last))
    leap_day = (month == 2) & (day == 29)
    leap = lambda y: (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    days = F.when(leap_day, F.array(F.lit(29)))
    for first, last in DAY_RANGES:
        days = days.when(day.between(first, last), numbers(first, last))
    # Months with as many digits that have all these days.
    lasts = lambda m: (day < 29) | (m != 2) & ((day < 31) | ~m.isin(4, 6, 9, 11))
    return F.struct(
        year.alias("year"), month.alias("month"), day.alias("day"),
        F.when(leap_day, F.filter(numbers(FIRST_YEAR, LAST_YEAR), leap)).otherwise(numbers(FIRST_YEAR, LAST_YEAR)).alias("years"),
        F.when(leap_day, F.array(F.lit(2))).otherwise(F.filter(numbers(1, 12), lambda m: ((m > 9) == (month > 9)) & lasts(m))).alias("months"),
        days.alias("days"))


def _new_date(value: Column, key: str) -> Column:
    """The pseudonym of a valid date, written like ``value``."""
    units = ("year", "month", "day")

    def move(of: Column) -> Column:
        at = F.array(*[F.array_position(of[f"{u}s"], of[u]) - 1 for u in units])
        moved = feistel(at, F.array(*[F.size(of[f"{u}s"]).cast("long") for u in units]), key, F.lit("date"))
        return _let(moved, lambda m: F.array(*[F.get(of[f"{u}s"], F.get(m, F.lit(i)).cast("int")).cast("string") for i, u in enumerate(units)]))

    def write(new: Column) -> Column:
        parts, sign = F.split(value, r"[./-]"), F.when(value.contains("/"), "/").otherwise(".")
        padded = lambda number, at: F.lpad(new[number], F.length(parts[at]), F.lit("0"))
        return (F.when(value.rlike(r"^\d{4}-"), F.concat_ws("-", new[0], padded(1, 1), padded(2, 2)))
                .when(_month_first(value), F.concat(padded(1, 0), sign, padded(2, 1), sign, new[0]))
                .otherwise(F.concat(padded(2, 0), sign, padded(1, 1), sign, new[0])))

    whole = lambda d: F.struct(F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))
    return _let(_date(value), lambda d: _let(whole(d), lambda w: _let(_places(w), lambda of: _let(move(of), write))))


def _new_name(name: Column, key: str) -> Column:
    """A name with every letter and digit moved within its alphabet; other signs stay."""
    chars = F.filter(F.split(name, ""), lambda c: c != "")
    code = lambda c: F.ascii(F.lower(c)).cast("long")

    def of_alphabet(c: Column, pick) -> Column:
        found = F.when(c.between("0", "9"), pick(ord("0"), 10))
        for first, last in ALPHABETS:
            found = found.when(code(c).between(ord(first), ord(last)), pick(ord(first), ord(last) - ord(first) + 1))
        return found

    known = F.transform(chars, lambda c: F.struct(
        c.alias("c"), code(c).alias("code"), F.coalesce(of_alphabet(c, lambda first, _: F.lit(first)).cast("long"), code(c)).alias("first"),
        F.coalesce(of_alphabet(c, lambda _, size: F.lit(size)), F.lit(1)).cast("long").alias("size")))
    sign = lambda number: F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")

    def written(k: Column, v: Column) -> Column:
        new = sign(k["first"] + v)
        return F.when(k["size"] == 1, k["c"]).when(k["c"] != F.lower(k["c"]), F.upper(new)).otherwise(new)

    def move(letters: Column) -> Column:
        moved = feistel(F.transform(letters, lambda k: k["code"] - k["first"]), F.transform(letters, lambda k: k["size"]), key, F.lit("email"))
        return F.array_join(F.zip_with(letters, moved, written), "")

    return _let(known, move)


def _iban_rest(chars: Column) -> Column:
    """The remainder modulo 97 of an IBAN's characters, the country and check digits moved to the end."""
    turned = F.concat(F.slice(chars, F.lit(5), F.size(chars)), F.slice(chars, 1, 4))
    step = lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)
    return F.aggregate(turned, F.lit(0), step)


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: (c != "") & (c != " "))


def _new_iban(value: Column, key: str) -> Column:
    """Another valid IBAN of the same country and form."""
    is_digit = lambda c: c.between("0", "9")
    zero = lambda c: F.when(is_digit(c), 48).otherwise(65)

    def move(chars: Column) -> Column:
        body = F.slice(chars, F.lit(5), F.size(chars))
        mixed = feistel(F.transform(body, lambda c: (F.ascii(c) - zero(c)).cast("long")),
                        F.transform(body, lambda c: F.when(is_digit(c), 10).otherwise(26).cast("long")), key, F.lit("iban"))
        return F.concat(F.slice(chars, 1, 2), F.array(F.lit("0"), F.lit("0")), F.zip_with(body, mixed, lambda c, v: F.char((v + zero(c)).cast("long"))))

    def check(chars: Column) -> Column:
        digits = F.lpad((98 - _iban_rest(chars)).cast("string"), 2, "0")
        return F.concat(F.array_join(F.slice(chars, 1, 2), ""), digits, F.array_join(F.slice(chars, F.lit(5), F.size(chars)), ""))

    def write(whole: Column) -> Column:
        # Each character of the value gives way to the next of the new one; spaces stay.
        state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        put = lambda s, c: F.when(c == " ", F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))).otherwise(
            F.struct(F.concat(s["text"], F.substring(whole, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        return F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), state, put, lambda s: s["text"])

    return _let(_characters(value), lambda chars: _let(move(chars), lambda new: _let(check(new), write)))


def kind_of(value: Column) -> Column:
    """Which of KINDS a found value is, or NULL if it fails validation: check digit, octets, calendar."""
    octets = F.split(value, r"\.").cast("array<int>")
    is_date = value.rlike(r"^(\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})$")
    in_cycle = F.year(_date(value)).between(FIRST_YEAR, LAST_YEAR)
    return (
        F.when(value.contains("@"), "email").when(value.rlike("^[A-Z]"), F.when(_iban_rest(_characters(value)) == 1, "iban")).when(value.startswith("+") | value.rlike(f"^{NATIONAL}$"), "phone")
        .when(is_date, F.when(in_cycle, "date"))
        .when(value.rlike(r"^\d+(\.\d+){3}$"), F.when(F.forall(octets, lambda o: o < 256), "ip"))
        .when(_luhn_sum(_digits(value), 1) % 10 == 0, "card")
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a found value; values that fail validation stay as they are."""
    kind, digits = kind_of(value), _digits(value)
    tens = lambda x: F.transform(x, lambda _: F.lit(10))
    body = feistel(F.slice(digits, 1, F.size(digits) - 1), tens(F.slice(digits, 1, F.size(digits) - 1)), key, F.lit("card"))
    check = (10 - _luhn_sum(body, 0) % 10) % 10
    country = F.size(_digits(F.regexp_extract(value, COUNTRY, 0)))
    national = F.slice(digits, country + 1, F.size(digits) - country)
    octets = F.split(value, r"\.").cast("array<long>")
    return (
        F.when(kind == "card", _fill(value, F.concat(body, F.array(check))))
        .when(kind == "phone", _fill(value, F.concat(F.slice(digits, F.lit(1), country), feistel(national, tens(national), key, F.lit("phone")))))
        .when(kind == "ip", F.array_join(feistel(octets, F.transform(octets, lambda _: F.lit(256)), key, F.lit("ip")).cast("array<string>"), "."))
        .when(kind == "iban", _new_iban(value, key)).when(kind == "date", _new_date(value, key))
        .when(kind == "email", F.concat(_new_name(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1)))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Per row of ``docs``: doc_id, the text with pseudonyms in place of personal data, and how many of each kind.

    NULL texts stay NULL and empty ones empty, with no replacements. Repeated rows are treated alike. An
    empty table gives no rows. Runs with the same ``key`` agree.
    """
    found = docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)).alias("found"))
    named = found.select(
        "doc_id", "text", F.transform("found", lambda v: pseudonym(v, key)).alias("new"), F.transform("found", kind_of).alias("kinds"))
    between = F.split("text", PATTERN, -1)
    joined = F.array_join(F.zip_with(between, F.concat(F.col("new"), F.array(F.lit(""))), lambda text, value: F.concat(text, value)), "")
    count = lambda kind: F.coalesce(F.size(F.filter("kinds", lambda k: k == kind)), F.lit(0))
    return named.select(
        "doc_id", F.when(F.size("new") > 0, joined).otherwise(F.col("text")).alias("text"),
        *[F.when(F.col("text").isNull(), 0).otherwise(count(kind)).alias(f"n_{kind}") for kind in KINDS])
