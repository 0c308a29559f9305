"""Replace personal data in text by keyed pseudonyms of the same format.

Values are found by pattern and validated: card numbers by their check digit, addresses by the
range of each part, dates by the calendar. A Feistel network then permutes each value within
its own format: halves of the value take turns in being shifted by a keyed hash of the other
half. That is a permutation, so distinct values of one format stay distinct, and equal values
get equal pseudonyms in every document, which keeps links between records.

* Letters, digits and separators keep their places; letters keep their case.
* E-mail addresses keep their domain, phone numbers their country code.
* Card numbers keep a valid check digit, IPv4 parts stay within 0-255, and dates stay valid
  dates between 1900-01-01 and 2099-08-05 (dates outside are not personal and stay).
* Access keys, tokens and passwords count as personal data, whatever the case of their keyword.

Null text stays null, empty text empty; all other columns pass through. Values that fail
validation are left as they are. Everything runs as column expressions within one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 4
#: Days in the two parts of a date number; their product spans 1900-01-01 to 2099-08-05.
DATE_SIDE = 270
#: What to look for. Each pattern can only start at the edge of a word, so long words are read once.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
              r"|(?<![A-Za-z0-9])(?i:password|passwd|token|secret|api_key)\s?[=:]\s?\"?[A-Za-z0-9_-]{8,128}",
    "date": r"(?<![\d.-])\d{4}-\d{2}-\d{2}(?![\d.-])",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d]|\.\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d)",
}
ANY = "|".join(PATTERNS.values())
#: Every value holds one of these, so texts without them need no further search.
HINT = "[0-9@=:]"
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _keyed(key: Column, tweak: str, value: Column, at: Column | int = 0) -> Column:
    """A number below 2^32 that depends on the secret key, a label, the value and a position."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(tweak), value, F.lit(at).cast("string")), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _rounds(pair: Column, tweak: str, left, right) -> Column:
    """A Feistel network on struct(a, b): ``left`` and ``right`` take turns in moving one half,
    given the other half and the round's label."""
    for k in range(0, ROUNDS, 2):
        pair = _let(pair, lambda p: F.struct(left(p["a"], p["b"], f"{tweak}{k}").alias("a"), p["b"].alias("b")))
        pair = _let(pair, lambda p: F.struct(p["a"].alias("a"), right(p["b"], p["a"], f"{tweak}{k + 1}").alias("b")))
    return pair


def permute_pair(key: Column, left: Column, right: Column, sides: tuple[int, int], tweak: str) -> Column:
    """A keyed permutation of all pairs with 0 <= left < sides[0] and 0 <= right < sides[1]."""
    pair = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    move = lambda value, other, label, side: (value + _keyed(key, label, other.cast("string"))) % side
    return _rounds(pair, tweak, lambda a, b, label: move(a, b, label, sides[0]),
                   lambda b, a, label: move(b, a, label, sides[1]))


def permute_text(key: Column, value: Column, tweak: str) -> Column:
    """A keyed permutation of all texts with the same pattern of digits, letters and others."""
    def shift(text: Column, other: Column, label: str) -> Column:
        def one(ch: Column, i: Column) -> Column:
            moved = ch
            for letters in ALPHABETS:
                n = len(letters)
                place = F.instr(F.lit(letters), ch)
                moved = F.when(place > 0, F.substring(
                    F.lit(letters), ((place - 1 + _keyed(key, label, other, i)) % n + 1).cast("int"), F.lit(1))
                ).otherwise(moved)
            return moved
        return F.array_join(F.transform(F.filter(F.split(text, ""), lambda c: c != ""), one), "")

    half = F.floor(F.length(value) / 2).cast("int")
    pair = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                    F.substring(value, half + 1, F.length(value)).alias("b"))
    return _let(_rounds(pair, tweak, shift, shift), lambda p: F.concat(p["a"], p["b"]))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a text of digits whose last one counts once."""
    reverse = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    weighed = F.transform(reverse, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        (2 * c.cast("int")) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(weighed, F.lit(0), lambda total, n: total + n)


def in_shape(digits: Column, shape: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    chars = F.filter(F.split(shape, ""), lambda c: c != "")
    placed = F.transform(chars, lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
        digits, F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))
    ).otherwise(c))
    return F.array_join(placed, "")


def _card(key: Column, value: Column) -> Column:
    def number(digits: Column) -> Column:
        body = permute_text(key, F.substring(digits, F.lit(1), F.length(digits) - 1), "card")
        return _let(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return _let(F.regexp_replace(value, "[ -]", ""), lambda digits: F.when(
        check_sum(digits) % 10 == 0, _let(number(digits), lambda n: in_shape(n, value))).otherwise(value))


def _ip(key: Column, value: Column) -> Column:
    def moved(parts: Column) -> Column:
        n = lambda i: parts[i].cast("int")
        pair = permute_pair(key, n(0) * 256 + n(1), n(2) * 256 + n(3), (65536, 65536), "ip")
        return F.when(F.array_max(F.transform(parts, lambda p: p.cast("int"))) < 256, _let(
            pair, lambda p: F.concat_ws(".", *[F.floor(p[h] / d % 256).cast("string")
                                               for h in "ab" for d in (256, 1)]))).otherwise(value)
    return _let(F.split(value, r"\."), moved)


def _date(key: Column, value: Column) -> Column:
    def moved(day: Column) -> Column:
        pair = permute_pair(key, F.floor(day / DATE_SIDE), day % DATE_SIDE, (DATE_SIDE, DATE_SIDE), "date")
        return F.when((day >= 0) & (day < DATE_SIDE ** 2), _let(pair, lambda p: F.date_format(F.date_add(
            F.lit("1900-01-01").cast("date"), (p["a"] * DATE_SIDE + p["b"]).cast("int")), "yyyy-MM-dd"))
        ).otherwise(value)
    return _let(F.datediff(value.try_cast("date"), F.lit("1900-01-01").cast("date")), moved)


def _after(key: Column, value: Column, kept: str, tweak: str) -> Column:
    """Permutes what follows the prefix that matches ``kept``."""
    return _let(F.regexp_extract(value, kept, 0), lambda head: F.concat(head, permute_text(
        key, F.substring(value, F.length(head) + 1, F.length(value)), tweak)))


def pseudonym(key: Column, value: Column) -> Column:
    """The pseudonym of one value found by ``PATTERNS``."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(is_a("email"), F.concat(permute_text(key, F.substring_index(value, "@", 1), "email"),
                                           F.lit("@"), F.substring_index(value, "@", -1)))
            .when(is_a("secret"), _after(key, value, r"^(?:AKIA|\w+\s?[=:]\s?\"?)", "secret"))
            .when(is_a("date"), _date(key, value))
            .when(is_a("ip"), _ip(key, value))
            .when(is_a("phone"), _after(key, value, r"^(?:\+1|\+\d{1,2}|)", "phone"))
            .otherwise(_card(key, value)))


def replace_private(text: Column, key: str) -> Column:
    """``text`` with every validated value replaced by its pseudonym under ``key``."""
    secret = F.lit(key)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(secret, v))
    merged = F.array_join(F.flatten(F.zip_with(F.split(text, ANY), found, lambda plain, name: F.array(
        plain, F.coalesce(name, F.lit(""))))), "")
    return F.when(text.rlike(HINT), merged).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in its text column replaced."""
    return docs.withColumn(text, replace_private(F.col(text), key))


def secret_key(spark: SparkSession) -> str:
    """The key that the setting ``spark.fraudscope.pseudonymKey`` holds. Without it pseudonyms are
    made under a public key: stable across runs, but open to anyone who tries values."""
    return spark.conf.get("spark.fraudscope.pseudonymKey", "public")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and whether that changed them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pseudonymise(docs.withColumn("_before", F.col("text")), secret_key(spark)).withColumn(
        "changed", ~F.col("text").eqNullSafe(F.col("_before"))).drop("_before")
