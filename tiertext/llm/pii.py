"""Personal data in texts, plain or disguised, at its place in the original.

Plain e-mail addresses, IP addresses, card and phone numbers are found as
written.  A second pass reads a normalised text: look-alike characters become
ASCII, spelled digits become digits, and "(at)" or "dot" become their signs.
Each character of the normalised text remembers the characters that it came
from, so what is found there is reported at its place in the source text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tiertext.llm.common import read, text_or_empty
from tiertext.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# An e-mail address is found by its @: names are read backwards from there, domains forwards.
# So a long run of letters is read once, not once for each place where a name could start.
NAME_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = str.maketrans("авеоркхсумтнАВЕОРКХСМТНіѕјοαΟΑ", "abeopkxcymthABEOPKXCMTHisjoaOA")
# Full-width forms of the printable ASCII characters.
LOOK_ALIKES |= {0xFEE0 + c: c for c in range(0x21, 0x7F)}
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
          "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}

SUSPECT = re.compile("[" + "".join(map(chr, LOOK_ALIKES)) + "]")
_DIGIT = "(?:" + "|".join(DIGITS) + ")"
DISGUISE = re.compile(
    rf"(?P<digits>(?<![^\W0-9]){_DIGIT}(?:[\s,-]+{_DIGIT})*(?![^\W0-9])(?:(?<=plus)\s+(?=[0-9]))?)"
    r"|(?P<at>(?<!\s)\s*+[\[({<]\s*+(?:at|@)\s*+[\])}>]\s*|(?<!\s)\s++at\s++(?=[a-z0-9-]+\s*(?:[\[({<]\s*dot|dot\s)))"
    r"|(?P<dot>(?<!\s)\s*+[\[({<]\s*+(?:dot|\.)\s*+[\])}>]\s*|(?<=[a-z0-9])\s++dot\s++(?=[a-z0-9]))", re.IGNORECASE)
WORDS = re.compile(_DIGIT, re.IGNORECASE)
# What stands before or after spelled digits that are part of a number.
BEFORE = re.compile(r"(?:[0-9+][\s().,-]{0,3}|\w\.|\bdot\s*[\])}>]?\s*|[\[({<]\s*\.\s*[\])}>]\s*)\Z", re.IGNORECASE)
AFTER = re.compile(rf"[\s().,-]{{0,3}}[0-9]|\.{_DIGIT}|\s*+(?:[\[({{<]\s*+)?dot\b|\s*+[\[({{<]\s*+\.", re.IGNORECASE)


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the leftmost e-mail addresses that don't overlap."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in NAME_SIGNS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def find(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the personal data written plainly in ``text``."""
    found = [("email", *span) for span in _emails(text)]
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        found += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def disguises(text: str) -> Iterator[re.Match]:
    """Disguised signs, and spelled digits that are many or stand next to figures, a plus sign or a dot."""
    for match in DISGUISE.finditer(text):
        if (not match["digits"] or BEFORE.search(text[max(match.start() - 10, 0):match.start()]) or AFTER.match(text, match.end())
                or len(WORDS.findall(match[0])) >= 7):
            yield match


def reveal(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where each of its characters starts and ends in the source."""
    plain = text.translate(LOOK_ALIKES)
    out, starts, ends, done = [], [], [], 0

    def copy(end: int) -> None:
        out.append(plain[done:end])
        starts.extend(range(done, end))
        ends.extend(range(done + 1, end + 1))

    for match in disguises(plain):
        copy(match.start())
        if match["digits"]:
            signs = [(DIGITS[m[0].lower()], match.start() + m.start(), match.start() + m.end()) for m in WORDS.finditer(match[0])]
        else:
            signs = [("@" if match["at"] else ".", *match.span())]
        for sign, start, end in signs:
            out.append(sign)
            starts.append(start)
            ends.append(end)
        done = match.end()
    copy(len(plain))
    return "".join(out), starts, ends


def find_all(text: str) -> list[dict]:
    """Plain and disguised personal data, by kind and start; plain finds are never displaced."""
    spans = [(*s, False) for s in find(text)]
    if SUSPECT.search(text) or any(disguises(text)):
        revealed, starts, ends = reveal(text)
        plain = list(spans)
        for kind, start, end in find(revealed):
            start, end = starts[start], ends[end - 1]
            if all(k != kind or end <= s or e <= start for k, s, e, _ in plain):
                spans.append((kind, start, end, True))
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in spans]


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]))


@F.arrow_udf(SPANS)
def personal_data(texts: pa.Array) -> pa.Array:
    """Spans of personal data in each whole text, in code points, the end exclusive."""
    return pa.array((find_all(t.as_py()) for t in texts), to_arrow_type(SPANS))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array) -> pa.Array:
    def mask(text: str) -> str:
        out, done = [], 0
        for span in sorted(find_all(text), key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                out += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
            done = max(done, span["end"])
        return "".join([*out, text[done:]])

    return pa.array((mask(t.as_py()) for t in texts), pa.string())


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Documents whose text has ``[EMAIL]``, ``[PHONE]`` and so on in place of personal data; null stays null."""
    text = F.when(F.col("text").isNotNull(), _masked(text_or_empty()))
    masked = documents.withColumn("text", text)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length(text_or_empty()).cast(documents.schema["n_chars"].dataType))
    return masked.select(documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    ship_package(spark)
    found = read(spark, data_dir, "documents").select("doc_id", personal_data(text_or_empty()).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = _listed(F.filter("found", lambda s: ~s["disguised"]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
