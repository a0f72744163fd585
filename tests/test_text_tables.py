"""Text stages over the stored posts agree with a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from tests.helpers import duck
from tiertext.functions.porter import porter_stem
from tiertext.plans import posts

LEADING = set(".!?,:;'\"([><-")
TRAILING = set(".!?,:;'\")]<>-")
WORD = re.compile(r"[A-Za-z':-]+")


def tokens(text):
    if text is None:
        return []
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", text.lower()) if t]


def strip(token):
    i = 0
    while i < len(token) and token[i] in LEADING:
        i += 1
    rest = token[i:]
    j = len(rest)
    floor = 0 if i > 0 else 1
    while j > floor and rest[j - 1] in TRAILING:
        j -= 1
    return rest[:j]


def words(text):
    return [s for s in (strip(t) for t in tokens(text)) if s and WORD.fullmatch(s)]


def _stops(data_dir):
    return {w.lower() for (w,) in duck(data_dir).sql("SELECT word FROM stop_words").fetchall()
            if w}


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _posts(data_dir):
    rows = duck(data_dir).sql("SELECT message_id, ingested_at, text FROM tagged_posts").fetchall()
    return [(m, _naive(t), x) for m, t, x in rows]


def _compare(spark_rows, want):
    got = Counter((r["message_id"], r["ingested_at"], tuple(r[-1])) for r in spark_rows)
    assert got == Counter(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = _posts(data_dir)
    stops = _stops(data_dir)
    _compare(posts.tokenize(spark, data_dir).collect(),
             [(m, t, tuple(tokens(x))) for m, t, x in rows])
    _compare(posts.strip_punctuation(spark, data_dir).collect(),
             [(m, t, tuple(strip(k) for k in tokens(x))) for m, t, x in rows])
    _compare(posts.filter_word_tokens(spark, data_dir).collect(),
             [(m, t, tuple(words(x))) for m, t, x in rows])
    kept = [(m, t, tuple(w for w in words(x) if w.lower() not in stops)) for m, t, x in rows]
    _compare(posts.remove_stopwords(spark, data_dir).collect(), kept)
    _compare(posts.normalized_terms(spark, data_dir).collect(),
             [(m, t, tuple(porter_stem(w) for w in ws)) for m, t, ws in kept])
