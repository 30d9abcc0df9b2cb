"""Personal data in free text: Aho-Corasick anchors, expanded and validated by local parsers.

One pass of an Aho-Corasick automaton over a text finds the anchors: at-signs, URL schemes, plus signs, digits and
identifier cues such as ``token`` or ``iban`` in any case.  Around each anchor a small parser grows the span to its
boundaries and checks it (address parts, checksum, digit count); every kind of identifier has its own.  Work per text is
linear in its length.

Defined results: a null or empty text has no spans; every other column passes through untouched, whatever its name;
repeated rows give repeated results.  Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provisio.sources.tables import read_table

#: Kinds in the order in which spans are listed.  The last two need a cue in front of the value.
KINDS = ("email", "ip", "card", "phone", "identifier", "login")
BASE_KINDS = KINDS[:4]
#: Words that announce a value after ``:``, ``=`` or a blank, by the form of that value.  The words of one cue may also be
#: joined by ``_``, ``-`` or nothing, as in ``apiKey``.
CUES = {
    "key": ("token", "secret", "api key", "access key", "secret key", "private key", "bearer"),
    "password": ("password", "passwd"),
    "iban": ("iban",),
    "number": ("ssn", "social security number", "passport", "account number", "account no", "customer number", "customer no"),
}
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
SPANS_TYPE = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What stands between a cue and its value: the quote that ends a name, a word for "number", a sign, the opening quote.
ANNOUNCED = re.compile(r"""(?![A-Za-z0-9])["']?(?:(?:[\s-]{0,3}(?:number|no|nr)\b|(?<=no))\.?)?\s{0,3}(?::?=>?|:|\#|is\b)?\s{0,3}["']?""", re.I)
#: A value that only a blank parts from its cue must have such a piece, or else it is taken for the next word.
MIXED = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{8,}|[0-9]{12,}")
VALUES = {
    "key": re.compile(r"[A-Za-z0-9_/+~-](?:[A-Za-z0-9_/+~-]|\.(?=[A-Za-z0-9_-])){7,}={0,2}"),
    "password": re.compile(r"""[^\s"'<>,;()\[{][^\s"'<>,;]{4,}[^\s"'<>,;.:!?)\]}]"""),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?:[ \xa0-]?[A-Z0-9]){11,30}", re.I),
    "number": re.compile(r"(?=(?:[ .-]?[0-9]){8})[0-9]{2,}(?:[ .-][0-9]{2,})*(?![A-Za-z0-9_/+-])|[A-Za-z0-9_/+-]{8,}|[A-Za-z0-9]{6,7}(?![A-Za-z0-9])"),
}
#: Characters of a bank account number by country.
ACCOUNT_LENGTHS = {c[:2]: int(c[2:]) for c in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28
CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23
IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23
PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24
XK20 YE30""".split()}
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in "@+0123456789":
        found.add_word(mark, (mark if mark in "@+" else "0", 1))
    for form, cues in CUES.items():
        for cue in cues:
            for joint in (" ", "_", "-", ""):
                spelled = cue.replace(" ", joint)
                found.add_word(spelled, (form, len(spelled)))
    for scheme in SCHEMES:
        found.add_word(scheme, ("scheme", len(scheme)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    own = sum(map(int, digits[-1::-2]))
    return (own + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _lower(text: str) -> str:
    """The text in lower case with every letter in its place; letters that would become two stay as they are."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def passes_mod_97(account: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account_end(text: str, start: int, end: int) -> int | None:
    """End of the bank account number at the start of text[start:end], which may run on into the next words."""
    places = [i for i in range(start, end) if text[i].isalnum()][:ACCOUNT_LENGTHS.get(text[start:start + 2].upper(), 0)]
    if places and not text[places[-1] + 1:places[-1] + 2].isalnum() and passes_mod_97("".join(text[i] for i in places)):
        return places[-1] + 1
    return None


def _identifier(text: str, form: str, at: int) -> tuple[int, int] | None:
    """The value of a form that a cue ending at ``at`` announces."""
    if not (gap := ANNOUNCED.match(text, at)) or not (m := VALUES[form].match(text, gap.end())):
        return None
    if form == "iban":
        end = _account_end(text, *m.span())
        return end and (m.start(), end)
    if form in ("key", "password") and gap[0].isspace() and not MIXED.search(m[0]):
        return None
    return m.span() if any("0" <= c <= "9" for c in m[0]) else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by kind, then start.

    Spans of one kind never overlap: a parser starts where the last candidate of its kind ended, whether or not that
    candidate passed its checks.
    """
    if not text:
        return []
    spans = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    run_end = 0
    for last, (anchor, length) in _anchors().iter(_lower(text)):
        at = last + 1 - length
        if anchor == "0":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := ADDRESS.match(text, at)):
                done["ip"] = m.end()
                if all(map(_is_byte, m.groups())):
                    spans["ip"].append((at, m.end()))
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    spans["card"].append((at, m.end()))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                done["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if m := PHONE.match(text, at):
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append((at, m.end()))
        elif anchor in CUES:
            starts_word = not text[at - 1:at].isalnum() or text[at - 1].islower() and text[at].isupper()
            if at >= done["identifier"] and starts_word and (span := _identifier(text, anchor, last + 1)):
                done["identifier"] = span[1]
                spans["identifier"].append(span)
        elif m := LOGIN.match(text, last + 1):
            spans["login"].append(m.span())
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def mask_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one mark."""
    spans = sorted((start, end, kind) for kind, start, end in find_spans(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += (text[at:start], f"<{kind}>")
        at = max(at, end)
    return "".join((*parts, text[at:]))


@F.arrow_udf(SPANS_TYPE)
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([find_spans(t) for t in texts.to_pylist()], pa.list_(kind))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([mask_text(t) for t in texts.to_pylist()], pa.string())


def personal_data_spans(text: Column) -> Column:
    """Array of (kind, start, end) for every piece of personal data in the text."""
    return _spans(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with personal data in ``text_col`` replaced by marks such as ``<email>``; null stays null."""
    return docs.withColumn(text_col, _masked(F.col(text_col)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data per document, for review and for audits of the masking step."""
    found = read_table(spark, folder, "documents").select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
