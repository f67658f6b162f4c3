"""Pseudonyms keep formats, checks and links.  All personal data here is made up."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from encore.llm import pseudonyms

KEY = "key for tests"


def _luhn(digits):
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


@pytest.fixture(scope="module")
def replace(spark):
    def run(texts, key=KEY):
        frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = frame.select("doc_id", pseudonyms.pseudonymised(F.col("text"), key).alias("x")).orderBy("doc_id").collect()
        return [(r.x.text, r.x.n_replaced) for r in rows]

    return run


def test_each_format_is_kept(replace):
    texts = ["card 4111 1111 1111 1111.", "card 4111111111111111", "born 1984-02-29", "born 29.02.1984", "born 31/12/2099",
             "from 192.168.10.254,", "call +1 (415) 555-0132 now", "id 078-05-1120", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"',
             "ann.lee@mail.example.com!!"]
    shapes = [r"card (\d{4} ){3}\d{4}\.", r"card \d{16}", r"born \d{4}-\d\d-\d\d", r"born \d\d\.\d\d\.\d{4}", r"born \d\d/\d\d/\d{4}",
              r"from \d+(\.\d+){3},", r"call \+1 \(\d{3}\) \d{3}-\d{4} now", r"id \d{3}-\d\d-\d{4}", r'token = "[0-9a-f]{40}"',
              r"user-[0-9a-f]{16}@[0-9a-f]{8}\.invalid!!"]
    found = replace(texts)
    for text, shape, (new, n) in zip(texts, shapes, found):
        assert n == 1 and new != text and re.fullmatch(shape, new), (text, new)
    cards = [re.sub(r"\D", "", new) for new, _ in found[:2]]
    assert cards[0] == cards[1] and _luhn(cards[0])
    assert date.fromisoformat(found[2][0][5:]).strftime("%d.%m.%Y") == found[3][0][5:]
    assert all(int(x) < 256 for x in found[5][0][5:-1].split("."))


def test_what_fails_its_check_stays(replace):
    texts = ["card 4111111111111112", "born 1984-02-30", "version 1.2.3", "from 300.1.1.1", "3 of 14 days in 2024", "", None, "no digits", "a@b",
             "0" * 40]
    assert replace(texts) == [(t, 0) for t in texts]


def test_numbers_next_to_each_other_are_told_apart(replace):
    card, phone, address = "4111 1111 1111 1111", "+1 (826) 555-4081", "190.137.223.204"
    (new_card, _), (new_run, _), (new_phone, _), (new_address, _), (abroad, _) = replace([card, "4111111111111111", phone, address, "+49 30 901820"])
    texts = {f"{card} 12/27": f"{new_card} 12/27", "4111111111111111 123": f"{new_run} 123", f"{card} 123": f"{new_card} 123",
             "7 4111111111111111": f"7 {new_run}", f"2027 {card}": f"2027 {new_card}", f"{card} {card}": f"{new_card} {new_card}",
             f"{phone} {address}": f"{new_phone} {new_address}", f"{phone} {card}": f"{new_phone} {new_card}", f"{phone} 2024": f"{new_phone} 2024",
             f"+49 30 901820 {address}": f"{abroad} {new_address}", f"+49 30 901820 {card}": f"{abroad} {new_card}"}
    assert [new for new, _ in replace(list(texts))] == list(texts.values())


def test_dates_with_the_month_first(replace):
    days = [date(1980, 1, 1) + timedelta(days=i) for i in range(366)]
    late = [d for d in days if d.day > 12]
    (us, n), (iso, _), (day_first, _) = replace([" ".join(d.strftime(form) for d in ds) for ds, form in
                                                 ((late, "%m/%d/%Y"), (late, "%Y-%m-%d"), (days, "%d/%m/%Y"))])
    assert n >= len(late) - 2
    assert [datetime.strptime(x, "%m/%d/%Y").date().isoformat() for x in us.split(" ")] == iso.split(" ")
    assert len({*us.split(" "), *day_first.split(" ")}) == len(late) + len(days)


def test_values_stay_linked_and_distinct(replace):
    days = [(date(1900, 1, 1) + timedelta(days=i)).isoformat() for i in range(0, 73170, 61)]
    (line, n), (again, _) = replace([" ".join(days), " ".join(days)])
    assert line == again and n >= len(days) - 2 and len(set(line.split(" "))) == len(days)
    addresses = [f"10.0.{i}.{j}" for i in range(12) for j in range(40)]
    (line, _), = replace([" ".join(addresses)])
    assert len(set(line.split(" "))) == len(addresses)
    assert replace([days[5]]) != replace([days[5]], key="another key")


def test_digits_are_permuted_one_to_one(spark):
    frame = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    found = {r[0] for r in frame.select(pseudonyms.permuted_digits(F.col("d"), KEY, "t")).collect()}
    assert found == {f"{i:03}" for i in range(1000)}


def test_long_texts_clashing_columns_and_plan(spark):
    text = "word 10.0.0.1 " * 20_000
    frame = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None)], "doc_id long, text string, found string")
    new = pseudonyms.pseudonymise(frame, KEY)
    assert new.columns == frame.columns and new.count() == 3
    assert {r.text is None or "10.0.0.1 " in r.text for r in new.where("doc_id = 1").collect()} == {False}
    assert not re.search("Python|Arrow|Pandas", new._jdf.queryExecution().executedPlan().toString())
    assert pseudonyms.pseudonymise(frame.limit(0), KEY).collect() == []


def test_the_key_is_in_no_plan(spark):
    new = pseudonyms.pseudonymise(spark.createDataFrame([(1, "from 10.0.0.1 on")], "doc_id long, text string"), "very secret words")
    new.collect()
    plans = new._jdf.queryExecution().toString() + new._jdf.queryExecution().executedPlan().treeString()
    assert "pseudonym" in plans and "very secret" not in plans


def _iban_rest(text):
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def test_bank_accounts_long_addresses_and_written_dates(replace):
    spaced, run = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    (a, n), (b, m), (bad, none) = replace([f"to {spaced}, please", run, "DE88370400440532013000"])
    assert re.fullmatch(r"to GB\d\d WEST (\d{4} ){3}\d\d, please", a) and re.fullmatch(r"DE\d{20}", b) and (n, m, none) == (1, 1, 0)
    assert _iban_rest(a[3:-8]) == _iban_rest(b) == 1 and spaced not in a and b != run
    (short, _), (long, _), (near, _), (code, n) = replace(["2001:db8::1", "2001:0DB8:0:0:0:0:0:0001", "2001:db8::2", "std::vector 12:30:45"])
    assert short == long != near and short.split(":")[:4] == near.split(":")[:4] and ipaddress.ip_address(short) and n == 0
    (us, _), (uk, _), (iso, _), (off, n) = replace(["March 5, 1984", "5 March 1984", "1984-03-05", "February 30, 1984"])
    assert datetime.strptime(us, "%B %d, %Y").date() == datetime.strptime(uk, "%d %B %Y").date() == date.fromisoformat(iso) and n == 0


def test_social_security_numbers_stay_possible(replace):
    given = [f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for s in (1, 9999)]
    (line, n), = replace([" ".join(given)])
    found = line.split(" ")
    assert n >= len(given) - 1 and len(set(found)) == len(given)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in found)
    impossible = "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000"
    assert replace([impossible]) == [(impossible, 0)]
