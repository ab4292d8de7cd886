"""Personal data in texts: patterns propose spans, checksums confirm, context decides.

Each kind has a pattern and a validator: address parts for IP addresses, the Luhn sum for
payment cards, the digit count for phone numbers, the mod-97 sum for bank accounts. These
always count. Loosely written numbers (identity numbers, phone numbers without a country
code, account numbers, dates of birth) start with a low score, and words nearby raise it
("ssn", "call", "account", "born") or lower it ("order", "version"); they count from
``MIN_SCORE``, unless they are part of a span that always counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingcast.sources.tables import read_table

#: Kinds whose spans count on their own, in the order of spans that begin together.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "id_number", "local_phone", "account", "birth_date")
MIN_SCORE = 0.7
CONTEXT_CHARS = 40

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, as the run's first digit would have matched.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: For each loosely written kind its pattern and the words that raise its score.
_LOOSE = {
    "id_number": (
        re.compile(r"(?<![0-9-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![0-9-])"),
        re.compile(r"\b(?:ssn|social security|tax id|identity|passport|insurance)\b", re.I),
    ),
    "local_phone": (
        re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
        re.compile(r"\b(?:phone|telephone|tel|call|mobile|cell|fax)\b", re.I),
    ),
    "account": (
        re.compile(r"(?<![0-9.-])[0-9]{8,12}(?![0-9-]|\.[0-9])"),
        re.compile(r"\b(?:account|acct|routing|iban)\b", re.I),
    ),
    "birth_date": (
        re.compile(r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"),
        re.compile(r"\b(?:born|birth|birthday|dob)\b", re.I),
    ),
}
_LOWERS = re.compile(r"\b(?:order|invoice|version|part|article|serial)\b", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the payment-card check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two check digits of a bank account number are right."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part and a domain, found from the @ so that long runs of letters
    cost no more than their length."""
    done, found = 0, text.find("@")
    while found >= 0:
        start, domain = found, _DOMAIN.match(text, found)
        if domain:
            while start > done and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < found:
                yield start, domain.end()
                done = domain.end()
        found = text.find("@", max(found + 1, done))


def _score(text: str, start: int, end: int, raises: re.Pattern) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : end + CONTEXT_CHARS]
    return 0.4 + 0.5 * bool(raises.search(near)) - 0.3 * bool(_LOWERS.search(near))


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data in a text, by start, then kind."""
    spans = []
    if "@" in text:
        spans += [(a, b, "email") for a, b in _emails(text)]
    for match in _IP.finditer(text):
        # Long parts are compared without their zeros, as they may be too long for int().
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            spans.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            spans.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                spans.append((*match.span(), "phone"))
    for match in _IBAN.finditer(text):
        if mod97(match[0]):
            spans.append((*match.span(), "iban"))
    certain = bytearray(len(text)) if spans else b""
    for start, end, _ in spans:
        certain[start:end] = b"\1" * (end - start)
    for kind, (pattern, raises) in _LOOSE.items():
        # Without such a word no number of the kind reaches the score.
        if raises.search(text):
            for match in pattern.finditer(text):
                start, end = match.span()
                if not any(certain[start:end]) and _score(text, start, end, raises) >= MIN_SCORE:
                    spans.append((start, end, kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [find_spans(text or "") for text in batch["text"].to_pylist()]
        starts, ends, kinds = (
            pa.array([[s[i] for s in spans] for spans in rows], pa.list_(kind))
            for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))
        )
        joined = [[f"{k}:{a}:{b}" for a, b, k in spans] for spans in rows]
        base = [",".join(t for t in x if t.split(":")[0] in BASE_KINDS) for x in joined]
        columns = {"doc_id": batch["doc_id"]}
        for kind in BASE_KINDS:
            columns[f"n_{kind}"] = pa.array([sum(s[2] == kind for s in x) for x in rows], pa.int64())
        columns["base_sha256"] = pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base])
        columns["spans"] = pa.array([",".join(x) for x in joined])
        columns |= {"starts": starts, "ends": ends, "kinds": kinds}
        yield pa.RecordBatch.from_pydict(columns)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All personal data in the texts, one row for each document.

    Returns doc_id, the counts n_email, n_ip, n_card and n_phone, base_sha256 (digest of the
    spans of these four kinds), spans (``kind:start:end``, joined by commas; positions in
    code points, end exclusive) and the same as arrays starts, ends and kinds. Null and
    empty texts have no spans; repeated rows stay; other columns are ignored.
    """
    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    schema += ", base_sha256 string, spans string, starts array<long>, ends array<long>, kinds array<string>"
    return documents.select("doc_id", "text").mapInArrow(_scan, schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each stored document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.drop("starts", "ends", "kinds")
