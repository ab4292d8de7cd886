"""Personal data spans against plain regular expressions; all data is made up for the test."""

import random
import re

from ratingcast.llm.personal_data import find_personal_data, find_spans, luhn, mod97

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if right[kind]:
                yield m.start(), m.end(), kind


def test_base_spans_equal_plain_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@x.y", "é", " ", "-", "+1", "(555) ", "4111 1111 1111 1111", ".", "10.0.0.1",
              "300.1.1.1", "7", "0", "5500005555555559", "+49 (30) 555-0123", "\n", "_%", "000001.2.3.4"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        found = [s for s in find_spans(text) if s[2] in PLAIN]
        assert found == sorted(plain_spans(text), key=lambda s: (s[0], list(PLAIN).index(s[2]))), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82 WEST 1234 5698 7654 32") and not mod97("GB83 WEST 1234 5698 7654 32")
    kinds = lambda text: [k for _, _, k in find_spans(text)]
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("ssn 078-05-1120") == ["id_number"]
    assert kinds("order 078-05-1120") == kinds("078-05-1120") == []
    assert kinds("call (555) 010-1234 or 555-010-1234") == ["local_phone"] * 2
    assert kinds("account 0012345678.") == ["account"] and kinds("born 1980-02-29") == ["birth_date"]
    assert kinds("on 1980-02-29 we sold 0012345678 of (555) 010-1234") == []
    assert kinds("call account invoice 0012345678") == []
    # Parts of a certain span are not found again.
    assert kinds("phone +1 555 010 1234") == ["phone"] and kinds("account 4111111111111111") == ["card"]


def test_odd_rows(spark):
    long = "x" * 300_000 + "@" + "1" * 300_000
    rows = [(1, None, "s"), (None, "", "s"), (2, long, "s"), (3, "a@b.c", "s"), (3, "a@b.c", "s")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in got) == [
        (0, 0, ""), (1, 0, ""), (2, 0, ""), (3, 1, "email:0:5"), (3, 1, "email:0:5")]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
