"""Exact spans against Python's re, added spans, and redaction. All personal data here is made up."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from tests.llm.rows import documents
from trendflow.llm import personal_data as PD
from trendflow.llm.personal_data import KINDS, find_personal_data, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["mail é a.b@c.de, x@y.z_d@e.f and @no", "a@b.c.d@e.f.g a@b", "1.2.3.4 1.2.3.4.5.6.7.8 300.1.1.1 0001.02.3.255 1.2.3.99999999999999999999999999999999999999999", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111 5",
         "4111 1111 1111 1111  4111 1111 1111 1111", "call +1 (274) 555-9629 or +49 30 1234567) +1 2 3 +1-2-3-4-5-6-7-8-9-", "😀 +1 (274) 555-9629 a@b.co", "7" * 20000, "a" * 50000 + "@b.c", "1 " * 5000, "a@b" + ".c" * 20000,
         "", None, "4111 1111 1111 1111 4111", "5-5-5-5-5-5-5-5-5-5-5-5", "+123456789 1.1.1.1", "x@y.com" * 3, "..@..", "+1" + " " * 9000]


def luhn(digits):
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")), "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_exact_spans_equal_a_plain_search(spark):
    table = documents(spark, dict(enumerate(TEXTS)))
    found = {r.doc_id: [tuple(x) for x in r.exact] for r in find_personal_data(table).collect()}
    assert found == {i: expected(t) for i, t in enumerate(TEXTS)}


def test_redaction_and_added_spans(spark):
    texts = {i: f"Please call +1 (2{i % 90 + 10}) 555-{1000 + i} today" for i in range(300)} | {1000 + i: f"total {i} 20{i % 90 + 10} and {i}.5" for i in range(300)}
    texts |= {5000: "Please call 1 (274) 555-9629 today", 5001: None, 5002: "a@b.co 1.1.1.1"}
    table = documents(spark, texts)
    redacted = redact(table)
    assert redacted.columns == table.columns
    rows = {r.doc_id: r.text for r in redacted.collect()}
    assert rows.keys() == texts.keys()
    assert all(rows[i] == "Please call [PHONE] today" for i in range(300))
    assert all(rows[1000 + i] == texts[1000 + i] for i in range(300))
    assert rows[5000] == "Please call [PHONE] today"
    assert rows[5001] is None and rows[5002] == "[EMAIL] [IP]"


def test_unmarked_phones_and_spelled_addresses_are_added_however_many(spark):
    exact = {i: f"{('Call', 'Try')[i % 2]} +1 (2{i % 90 + 10}) 555-{1000 + i} or jo.k{i}@mail{i % 7}.example" for i in range(200)}
    other = {1000 + i: f"On 2024-05-{i % 18 + 10} host 10.{i % 90 + 10}.20.{i % 50 + 10} had 12 {i + 100} 500 hits, read more at example{i % 9}.com" for i in range(200)}
    loose = {2000 + i: f"Call 1 (3{i % 90 + 10}) 555-{2000 + i} or (3{i % 90 + 10}) 555-{3000 + i}, write to ann.b{i} (at) host{i % 7} dot com" for i in range(300)}
    rows = {r.doc_id: r.text for r in redact(documents(spark, exact | other | loose)).collect()}
    assert {rows[i] for i in exact} == {"Call [PHONE] or [EMAIL]", "Try [PHONE] or [EMAIL]"}
    assert {rows[i] for i in loose} == {"Call [PHONE] or [PHONE], write to [EMAIL]"}
    assert all(rows[i] == t.replace(t.split()[3], "[IP]") for i, t in other.items())


def test_secrets_in_forms_that_training_did_not_use(spark):
    """The model knows quoted values after a name; these stand without quotes, in other alphabets and lengths."""
    def random_text(i, alphabet, n):
        rng = random.Random(i)
        return "".join(rng.choice(alphabet) for _ in range(n))

    hexes, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    known = {i: f'set token = "{random_text(i, hexes, 40)}" here' for i in range(200)}
    forms = ("export API_KEY={}", "the password is {} today", "access key: {}", "curl -d secret={}")
    new = {1000 + i: forms[i % 4].format(random_text(i, mixed, 20 + i % 30)) for i in range(200)}
    clean = {2000 + i: (f"commit {random_text(i, hexes, 40)} merged", f'token = "path/to/settings-file-{i}"', f"sha256: {random_text(i, hexes, 64)}", f"the secret Donaudampfschifffahrtsgesellschaft of part{i}")[i % 4] for i in range(200)}
    rows = {r.doc_id: r.text for r in redact(documents(spark, known | new | clean)).collect()}
    assert {rows[i] for i in known} == {'set token = "[SECRET]" here'}
    hidden = sum(rows[i] == forms[i % 4].format("[SECRET]") for i in new)
    wrong = sum(rows[i] != t for i, t in clean.items())
    assert hidden >= 0.95 * len(new)
    assert wrong <= 0.02 * (hidden + wrong)


def test_empty_table(spark):
    assert find_personal_data(documents(spark, {})).count() == 0
    assert redact(documents(spark, {})).count() == 0


def test_every_labelled_candidate_takes_part(spark, monkeypatch):
    stored = []

    def store(df, name):
        stored.append(df.count())
        return df

    monkeypatch.setattr(PD, "store", store)
    n = 25_000
    known = spark.range(n).select(F.xxhash64("id").alias("key"), F.lit(0).alias("start"), F.lit(3).alias("kind_no"), F.lit(12).alias("end"), F.format_string("555 %08d", "id").alias("match"),
                                  F.lit("call ").alias("before"), F.lit("").alias("after"), F.lit(1.0).alias("label"))
    PD.fit_spans(known)
    assert stored == [n]


def test_thresholds_are_the_least_with_the_wanted_precision(spark):
    pick = random.Random(6)
    rows = [(kind, float(pick.random() < level / 20), pick.choice((1.0, 1 / 9)), level / 20) for kind in (0, 1) for level in range(21) for _ in range(40)]
    want = {}
    for kind in (0, 1):
        levels = sorted({r[3] for r in rows}, reverse=True)
        for level, after in zip(levels, [*levels[1:], None]):
            own = [(r[1], round(9 * r[2])) for r in rows if r[0] == kind and r[3] >= level]
            if sum(w for label, w in own if label) >= PD.PRECISION * sum(w for _, w in own):
                want[kind] = min(level, 0.5) if after is None else (level + after) / 2
    assert want and PD._thresholds(spark.createDataFrame(rows, "kind_no int, label double, weight double, p double")) == want
