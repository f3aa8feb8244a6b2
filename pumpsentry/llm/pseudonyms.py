"""Format-preserving pseudonyms for personal numbers, dates and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsentry.llm.common import read_table

ROUNDS = 10
# Days from 1900-01-01 to 2099-12-31; their number is 17 * 4297.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)

# What may be personal: e-mail addresses, dates, addresses of the form 1.2.3.4, and runs of digits with the separators
# that card and telephone numbers use.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\d.:/-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-]|\.\d)"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w+-])(?<!\d[ .])\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\w-]|[ .]\d)"
NATIONAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
# International account numbers, in one piece or in groups of four.
ACCOUNT = (r"(?<![\w-])[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?![\w-])")
PATTERN = "|".join((ACCOUNT, EMAIL, DATE, IPV4, PHONE, NATIONAL, CARD))


def feistel(value: Column, left: Column, right: Column, key: str, tweak: Column) -> Column:
    """Permute the whole numbers from 0 to left * right - 1, keyed by ``key`` and ``tweak``.

    The two halves are changed in turn by a keyed hash of the other half, added modulo the half's size.
    """
    def turn(half, i):
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), tweak, i, half), 256), 1, 15), 16, 10).cast("long")

    def step(s, i):
        even = i % 2 == 0
        return F.struct(F.when(even, F.pmod(s["l"] + turn(s["r"], i), left)).otherwise(s["l"]).alias("l"),
                        F.when(even, s["r"]).otherwise(F.pmod(s["r"] + turn(s["l"], i), right)).alias("r"))

    start = F.struct(F.call_function("div", value, right).alias("l"), F.pmod(value, right).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["l"] * right + s["r"])


def _power(n: Column) -> Column:
    return F.pow(F.lit(10), n).cast("long")


def permute_digits(digits: Column, key: str, kind: str | Column) -> Column:
    """Another string of as many digits; up to 18 digits."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    return F.lpad(feistel(F.coalesce(digits.try_cast("long"), F.lit(0).cast("long")), _power(half), _power(n - half), key, F.concat(kind, n)).cast("string"), n, "0")


def put_digits(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    parts = F.regexp_extract_all(form, F.lit(r"\d+|\D+"), F.lit(0))

    def add(s, p):
        number = p.rlike(r"^\d")
        return F.struct(F.concat(s["out"], F.when(number, F.substring(digits, s["at"], F.length(p))).otherwise(p)).alias("out"),
                        (s["at"] + F.when(number, F.length(p)).otherwise(0)).alias("at"))

    return F.aggregate(parts, F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), add, lambda s: s["out"])


def _date(text: Column, key: str) -> Column:
    """Another date in the same form; the text itself if it is no date of the two centuries."""
    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        left, right = (F.lit(n).cast("long") for n in DAYS)
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(day, left, right, key, F.lit("day")).cast("int")), form)
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), new)

    day_first = F.coalesce(moved("dd/MM/yyyy"), moved("MM/dd/yyyy"))
    return F.coalesce(F.when(text.rlike("^.{4}-"), moved("yyyy-MM-dd")).when(text.contains("/"), day_first).otherwise(moved("dd.MM.yyyy")), text)


def _address(text: Column, key: str) -> Column:
    """Another IPv4 address; the text itself if a part is above 255."""
    part = [F.split_part(text, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    size = F.lit(1 << 16).cast("long")
    new = feistel(((part[0] * 256 + part[1]) * 256 + part[2]) * 256 + part[3], size, size, key, F.lit("ip"))
    parts = [F.shiftright(new, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]
    return F.when(F.greatest(*part) < 256, F.concat_ws(".", *parts)).otherwise(text)


def _email(text: Column, key: str) -> Column:
    """The same domain, with every run of letters or digits before it replaced by another of the same kind."""
    name = F.substring_index(text, "@", 1)
    parts = F.regexp_extract_all(name, F.lit(r"[A-Za-z]{1,12}|\d{1,18}|[^A-Za-z\d]+"), F.lit(0))
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOP"

    def other(p):
        # Letters are read as a number to base 26.
        n, half = F.length(p), F.floor(F.length(p) / 2).cast("int")
        number = F.conv(F.translate(F.lower(p), small, digits), 26, 10).cast("long")
        sizes = [F.pow(F.lit(26), k).cast("long") for k in (half, n - half)]
        letters = F.translate(F.lpad(F.conv(feistel(number, *sizes, key, F.concat(F.lit("letters"), n)).cast("string"), 10, 26), n, "0"), digits, small)
        return F.when(p.rlike("^[A-Za-z]"), letters).when(p.rlike(r"^\d"), permute_digits(p, key, "mail")).otherwise(p)

    return F.concat(F.array_join(F.transform(parts, other), ""), F.lit("@"), F.substring_index(text, "@", -1))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled, the last one single."""
    def value(d, i):
        d = d.cast("int")
        return F.when(i % 2 == 1, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, v: a + v)


def _number(text: Column, key: str) -> Column:
    """Another card number with a valid check digit; the text itself if its own check digit is wrong."""
    digits = F.regexp_replace(text, r"\D", "")
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10)).cast("string")
    return F.when(luhn_sum(digits) % 10 == 0, put_digits(text, F.concat(body, check))).otherwise(text)


def account_remainder(text: Column) -> Column:
    """Remainder by 97 of an account number, its letters read as 10 to 35 and its first four characters put last."""
    moved = F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4))

    def add(total, c):
        value = F.conv(c, 36, 10).cast("int")
        return (total * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), add)


def _account(text: Column, key: str) -> Column:
    """Another account number of the same country and bank letters; the text itself if its check digits are wrong."""
    rest = F.substring(text, F.lit(5), F.length(text))
    digits = F.regexp_replace(rest, r"\D", "")
    first, second = F.substring(digits, 1, 18), F.substring(digits, F.lit(19), F.length(digits))
    new = put_digits(rest, F.concat(permute_digits(first, key, "account"), permute_digits(second, key, F.concat(F.lit("account"), first, F.lit("|")))))
    open_check = F.concat(F.substring(text, 1, 2), F.lit("00"), F.replace(new, F.lit(" "), F.lit("")))
    check = F.lpad((98 - account_remainder(open_check)).cast("string"), 2, "0")
    return F.when(account_remainder(F.replace(text, F.lit(" "), F.lit(""))) == 1, F.concat(F.substring(text, 1, 2), check, new)).otherwise(text)


def _telephone(text: Column, key: str) -> Column:
    """Another number with the same country code and separators."""
    code = F.regexp_extract(text, r"^(?:\+\d{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(text, F.length(code) + 1, F.length(text))
    digits = F.regexp_replace(rest, r"\D", "")
    return F.when(F.length(digits).between(6, 15), F.concat(code, put_digits(rest, permute_digits(digits, key, "phone")))).otherwise(text)


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one value that matches PATTERN, in the value's own format."""
    return (F.when(text.contains("@"), _email(text, key))
            .when(text.rlike("^[A-Z]"), _account(text, key))
            .when(text.rlike(f"^(?:{DATE})$"), _date(text, key))
            .when(text.rlike(f"^(?:{IPV4})$"), _address(text, key))
            .when(text.rlike(f"^(?:{PHONE})$"), _telephone(text, key))
            .when(text.rlike(f"^(?:{NATIONAL})$"), put_digits(text, permute_digits(F.regexp_replace(text, r"\D", ""), key, "national")))
            .otherwise(_number(text, key)))


def with_pseudonyms(df: DataFrame, text: str, key: str) -> DataFrame:
    """Replace the personal values in the column ``text``; equal values get equal pseudonyms in all rows.

    A value keeps its format and passes the same checks as before: card and account numbers their check digits, dates the calendar,
    network addresses their range.  What fails its check is no personal value and stays.  A permutation is undone only
    with ``key``.  Null and empty texts stay as they are.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), F.split(text, PATTERN, -1)
    new = F.zip_with(gaps, F.transform(found, lambda v: pseudonym(v, key)), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    return df.withColumn(text, F.when(F.col(text).rlike(PATTERN), F.array_join(new, "")).otherwise(F.col(text)))


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """Every document with pseudonyms in place of personal values; who has ``key`` can undo them."""
    return with_pseudonyms(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text", key)
