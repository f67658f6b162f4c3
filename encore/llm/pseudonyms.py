"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates that pass their format's check are permuted by a keyed
Feistel network within the values that the format allows.  A card number
becomes another valid card number, a date another date.  Under one key equal
values get equal pseudonyms in all documents, so links between documents
survive, and no two values share one.  Email addresses and secret tokens have
no such range; they get a keyed digest in their form.

All functions build Spark column expressions; texts never leave the JVM.  The
key comes from a table of one row, not from a literal, so query plans and the
logs that Spark writes of them don't show it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Spark hides settings with "secret" in their name where it lists them.
KEY_SETTING = "spark.encore.pseudonym.secret"

_KEY_COLUMN = "__pseudonym_key"
#: The key itself, or a column that holds it.
Key = str | Column

_ALONE, _ENDS = r"(?<![0-9A-Za-z])", r"(?![0-9A-Za-z])"
#: How card numbers are written: in one run, or in groups with one kind of sign (``~``) between them.
_CARD_GROUPS = ["[0-9]{4}~[0-9]{4}~[0-9]{4}~[0-9]{4}(?:~[0-9]{1,3})?", "[0-9]{4}~[0-9]{4}~[0-9]{4}~[0-9]{1,3}",
                "[0-9]{4}~[0-9]{6}~[0-9]{4,5}", "[0-9]{6}~[0-9]{13}", "[0-9]{8}~[0-9]{8}"]
_CARD = "|".join(["[0-9]{13,19}", *(groups.replace("~", sign) for groups in _CARD_GROUPS for sign in " -")])
#: Stands in ``PATTERNS`` for the valid card numbers of the text at hand.
_CARDS = "<cards>"
_NO_CARD = "(?!)"

_DAY, _MONTH, _YEAR, _BYTE = "(?:0[1-9]|[12][0-9]|3[01])", "(?:0[1-9]|1[0-2])", "(?:19|20)[0-9]{2}", "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A phone number ends before these.
_NEXT_VALUE = (rf"(?:(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?[0-9])|{_ALONE}(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}"
               rf"|{_DAY}/{_DAY}/{_YEAR}|[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}|(?:{_CARDS})){_ENDS})")
_MONTHS = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
#: What may be personal, most specific first.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "token": rf"{_ALONE}(?:[0-9a-f]{{32,128}}|[0-9A-F]{{32,128}}){_ENDS}",
    "iban": rf"{_ALONE}[A-Z]{{2}}[0-9]{{2}}(?:(?: [A-Z0-9]{{4}}){{2,7}}(?: [A-Z0-9]{{1,3}})?|[A-Z0-9]{{11,30}}){_ENDS}",
    "long_address": (r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                     r"|(?=[0-9A-Fa-f:]*[0-9])(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}))(?![0-9A-Za-z:]|\.[0-9])"),
    "address": rf"(?<![0-9A-Za-z.])[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "date": (rf"{_ALONE}(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{4}}|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}"
             rf"|{_MONTHS} [0-9]{{1,2}}, [0-9]{{4}}|[0-9]{{1,2}} {_MONTHS} [0-9]{{4}}){_ENDS}"),
    "social": rf"{_ALONE}(?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}}{_ENDS}",
    "phone": (rf"(?<![0-9A-Za-z+])(?:\+1[ .\-]?(?:\([0-9]{{3}}\)|[0-9]{{3}})[ .\-]?[0-9]{{3}}[ .\-]?[0-9]{{4}}"
              rf"|\+[0-9]{{1,3}}(?![ .\-]?(?:{_CARDS}){_ENDS})[ .\-]?(?:\([0-9]{{1,4}}\)|[0-9]{{1,4}})(?:(?![ .\-]?{_NEXT_VALUE})[ .\-]?[0-9]{{2,4}}){{2,4}}"
              rf"|\([0-9]{{3}}\) ?[0-9]{{3}}-[0-9]{{4}}|[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}){_ENDS}"),
    "card": rf"{_ALONE}(?:{_CARDS}){_ENDS}",
}
#: Sign and format of dates; of two formats with one sign, the first that gives a valid date holds.
DATE_FORMATS = [("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "dd/MM/yyyy"), ("/", "MM/dd/yyyy"), (", ", "MMMM d, yyyy"), (" ", "d MMMM yyyy")]
#: Dates are permuted within spans of 271 x 270 days, of which one covers 1900 to 2099.
_EPOCH, _DATE_SIDES = "1900-01-01", (271, 270)


def _permuted(high: Column, low: Column, high_size: Column, low_size: Column, key: Key, kind: str) -> Column:
    """Permute pairs of ``high`` below ``high_size`` and ``low`` below ``low_size``; gives ``a`` and ``b``."""
    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"), high_size.cast("long").alias("m"), low_size.cast("long").alias("n"))

    def turn(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), s["m"], s["n"], i, s["b"]).cast("binary"), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(s["b"].alias("a"), ((s["a"] + F.pmod(shift, s["m"])) % s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permuted_digits(digits: Column, key: Key, kind: str) -> Column:
    """Another string of as many digits (2 to 36), one to one."""
    def permute(d: Column) -> Column:
        left = F.floor(F.length(d) / 2).cast("int")
        right = (F.length(d) - left).cast("int")
        pair = _permuted(d.substr(F.lit(1), left), d.substr(left + 1, right), _power(left), _power(right), key, kind)
        return _bound(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, "0"), F.lpad(p["b"].cast("string"), right, "0")))

    return _bound(digits, permute)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced one by one."""
    blank = F.regexp_replace(shape, "[0-9]", "\x01")
    return F.aggregate(F.split(digits, ""), blank, lambda text, d: F.when(d == "", text).otherwise(
        F.overlay(text, d, F.instr(text, "\x01"))))


def luhn_digit(digits: Column) -> Column:
    """The check digit that completes a card number."""
    def add(s: Column, d: Column) -> Column:
        doubled = d.cast("int") * F.when(s["odd"], 2).otherwise(1)
        return F.struct((s["total"] + F.when(doubled > 9, doubled - 9).otherwise(doubled)).alias("total"), (~s["odd"]).alias("odd"))

    start = F.struct(F.lit(0).alias("total"), F.lit(True).alias("odd"))
    total = F.aggregate(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), start, add)["total"]
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_card(digits: Column) -> Column:
    return luhn_digit(digits.substr(F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _valid_cards(text: Column) -> Column:
    """A pattern of the card numbers in ``text`` that pass their check, wherever among other numbers they begin."""
    found = F.regexp_extract_all(text, F.lit(f"{_ALONE}(?=({_CARD}){_ENDS})"), F.lit(1))
    # Up to three digits after 16 are mostly a security code, not part of the number.
    shorter = F.transform(found, lambda c: F.regexp_replace(c, r"^((?:[0-9]{4}[ \-]){3}[0-9]{4})[ \-][0-9]{1,3}$", "$1"))
    valid = F.filter(F.array_distinct(F.concat(shorter, found)), lambda c: _is_card(_digits(c)))
    return _bound(valid, lambda v: F.when(F.size(v) > 0, F.array_join(v, "|")).otherwise(_NO_CARD))


def _card(found: Column, key: Key) -> Column:
    def swap(d: Column) -> Column:
        body = d.substr(F.lit(1), F.length(d) - 1)
        other = _bound(permuted_digits(body, key, "card"), lambda b: F.concat(b, luhn_digit(b)))
        return F.when(_is_card(d), _refilled(found, other))

    return _bound(_digits(found), swap)


def _phone(found: Column, key: Key) -> Column:
    country = F.regexp_extract(found, r"^\+[0-9]{1,3}(?=[ .\-(])", 0)
    rest = F.substring(found, F.length(country) + 1, F.length(found))
    return F.concat(country, _bound(rest, lambda r: _refilled(r, permuted_digits(_digits(r), key, "phone"))))


def _address(found: Column, key: Key) -> Column:
    def swap(parts: Column) -> Column:
        pair = _permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
        written = _bound(pair, lambda p: F.concat_ws(".", *(x for side in ("a", "b") for x in (F.floor(p[side] / 256), p[side] % 256))))
        return F.when(F.array_max(parts) <= 255, written)

    return _bound(F.split(found, r"\.").cast("array<int>"), swap)


def _long_address(found: Column, key: Key) -> Column:
    """Network and host part are permuted apart, so addresses of one network stay together."""
    def groups(side: Column) -> Column:
        return F.filter(F.split(side, ":"), lambda g: g != "")

    def swap(sides: Column) -> Column:
        gap = F.array_repeat(F.lit("0"), 8 - F.size(groups(sides[0])) - F.size(groups(F.coalesce(F.get(sides, 1), F.lit("")))))
        whole = F.concat(groups(sides[0]), gap, groups(F.coalesce(F.get(sides, 1), F.lit(""))))
        return _bound(F.transform(whole, lambda g: F.conv(g, 16, 10).cast("long")), write)

    def write(parts: Column) -> Column:
        half = F.lit(1 << 32)
        pairs = [_permuted(parts[i] * 65536 + parts[i + 1], parts[i + 2] * 65536 + parts[i + 3], half, half, key, kind) for i, kind in ((0, "network"), (4, "host"))]
        written = [_bound(pair, lambda p: F.concat_ws(":", *(F.lower(F.conv(x.cast("string"), 10, 16)) for side in ("a", "b")
                                                             for x in (F.floor(p[side] / 65536), p[side] % 65536)))) for pair in pairs]
        return F.when(F.size(parts) == 8, F.concat_ws(":", *written))

    return _bound(F.split(found, "::"), swap)


def _rest_of_97(characters: Column) -> Column:
    """The remainder by 97 of a string of digits and capital letters, where A stands for 10 and Z for 35."""
    def add(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(F.filter(F.split(characters, ""), lambda c: c != ""), F.lit(0), add)


def _iban(found: Column, key: Key) -> Column:
    """Country and letters stay; the other digits are permuted and the check digits worked out anew."""
    def swap(compact: Column) -> Column:
        country, account = F.left(compact, F.lit(2)), F.substring(compact, 5, 30)
        valid = _rest_of_97(F.concat(account, F.left(compact, F.lit(4)))) == 1

        def write(digits: Column) -> Column:
            bare = _refilled(account, digits)
            check = F.lpad((98 - _rest_of_97(F.concat(bare, country, F.lit("00")))).cast("string"), 2, "0")
            return _refilled(found, F.concat(check, digits))

        return F.when(valid & (F.length(_digits(account)) >= 2), _bound(permuted_digits(_digits(account), key, "iban"), write))

    return _bound(F.replace(found, F.lit(" "), F.lit("")), swap)


def _social(found: Column, key: Key) -> Column:
    """Another number with an area (1 to 899, but not 666), a group and a serial number that can exist."""
    def swap(parts: Column) -> Column:
        area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
        return _bound(_permuted(area * 99 + parts[1] - 1, parts[2] - 1, F.lit(898 * 99), F.lit(9999), key, "social"), write)

    def write(pair: Column) -> Column:
        area = F.floor(pair["a"] / 99) + 1
        numbers = ((area + F.when(area >= 666, 1).otherwise(0), 3), (pair["a"] % 99 + 1, 2), (pair["b"] + 1, 4))
        return F.concat_ws("-", *(F.lpad(n.cast("string"), width, "0") for n, width in numbers))

    return _bound(F.split(found, "-").cast("array<int>"), swap)


def _moved_day(days: Column, key: Key) -> Column:
    """Another day, one to one, and after the 12th of its month only if the given one is.

    So a date that can only be read month first never looks like the pseudonym of one written day first.
    """
    high, low = _DATE_SIDES
    day = lambda n: F.date_add(F.lit(_EPOCH).cast("date"), n)
    late = lambda n: F.dayofmonth(day(n)) > 12

    def step(n: Column) -> Column:
        place = F.pmod(n, F.lit(high * low))
        pair = _permuted(F.floor(place / low), place % low, F.lit(high), F.lit(low), key, "date")
        return _bound(pair, lambda p: (n - place + p["a"] * low + p["b"]).cast("int"))

    # Two days in five are early ones, so the walk practically always ends before its last step.
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(64)), step(days), lambda n, _: F.when(late(n) == late(days), n).otherwise(step(n)))
    return day(walked)


def _date(found: Column, key: Key) -> Column:
    read = [F.when(F.instr(found, sign) > 0, F.try_to_date(found, form)) for sign, form in DATE_FORMATS]

    def write(day: Column) -> Column:
        return F.coalesce(*(F.when(given.isNotNull(), F.date_format(day, form)) for given, (_, form) in zip(read, DATE_FORMATS)))

    days = F.datediff(F.coalesce(*read), F.lit(_EPOCH).cast("date"))
    return _bound(_bound(days, lambda d: _moved_day(d, key)), write)


def _digest(value: Column, key: Key, length: Column | int) -> Column:
    return F.left(F.sha2(F.concat(F.lit(key), F.lit(":"), F.lower(value)).cast("binary"), 512), length if isinstance(length, Column) else F.lit(length))


def _email(found: Column, key: Key) -> Column:
    return F.concat(F.lit("user-"), _digest(found, key, 16), F.lit("@"), _digest(F.substring_index(found, "@", -1), key, 8), F.lit(".invalid"))


def _token(found: Column, key: Key) -> Column:
    other = _digest(found, key, F.length(found))
    mixed = F.regexp_like(found, F.lit("[A-Fa-f]")) & F.regexp_like(found, F.lit("[0-9]"))
    return F.when(mixed, F.when(F.upper(found) == found, F.upper(other)).otherwise(other))


def pseudonym(found: Column, key: Key) -> Column:
    """The pseudonym of one matched value; a value that fails its format's check stays as it is."""
    makers = {"email": _email(found, key), "token": _token(found, key), "address": _address(found, key), "date": _date(found, key),
              "iban": _iban(found, key), "long_address": _long_address(found, key), "social": _social(found, key), "phone": _phone(found, key), "card": _card(found, key)}
    result = F.lit(None).cast("string")
    for kind, pattern in reversed(PATTERNS.items()):
        pattern = pattern.replace(_CARDS, _CARD if kind == "card" else _NO_CARD)
        result = F.when(F.regexp_like(found, F.lit(f"^(?:{pattern})$")), makers[kind]).otherwise(result)
    return F.coalesce(result, found)


def pseudonymised(text: Column, key: Key) -> Column:
    """A whole text with its personal data replaced: a struct of ``text`` and ``n_replaced``.

    A null text gives a null text and 0.
    """
    def replace_all(every: Column) -> Column:
        def replace(found: Column) -> Column:
            def join(new: Column) -> Column:
                joined = F.array_join(F.zip_with(F.split(text, every, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
                changed = F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)
                return F.struct(joined.alias("text"), F.size(changed).alias("n_replaced"))

            return _bound(F.transform(found, lambda m: pseudonym(m, key)), join)

        return _bound(F.regexp_extract_all(text, every, F.lit(0)), replace)

    unchanged = F.struct(text.alias("text"), F.lit(0).alias("n_replaced"))
    matched = _bound(F.replace(F.lit("|".join(PATTERNS.values())), F.lit(_CARDS), _valid_cards(text)), replace_all)
    return F.when(F.regexp_like(text, F.lit("[0-9@]")), matched).otherwise(unchanged)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key in the session's ``spark.encore.pseudonym.secret``, or a random one for this call."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def _keyed(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the key in a column of its own."""
    return documents.withColumn(_KEY_COLUMN, documents.sparkSession.createDataFrame([(key,)], "key string").scalar())


def pseudonymise(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``documents`` with the personal data in its texts replaced."""
    new = pseudonymised(F.col(f"`{text_col}`"), F.col(_KEY_COLUMN))["text"]
    return _keyed(documents, key).withColumn(text_col, new).drop(_KEY_COLUMN)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with pseudonyms, and how many values were replaced."""
    documents = _keyed(spark.read.parquet(f"{root}/documents.parquet"), pseudonym_key(spark))
    found = documents.select("doc_id", pseudonymised(F.col("text"), F.col(_KEY_COLUMN)).alias("found"))
    return found.select("doc_id", "found.text", "found.n_replaced")
