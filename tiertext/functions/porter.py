"""The original Porter suffix-stripping algorithm (M. F. Porter, 1980).

Written from the published description, in the region form used by the
Snowball ``porter`` stemmer: a suffix condition ``m > 0`` means the suffix lies
in region R1 and ``m > 1`` that it lies in R2.  Vowels are the lower-case
``a e i o u`` and a ``y`` that does not follow a vowel; upper-case letters and
other characters count as consonants.  The word is used as given: no
lower-casing and no exemption for short words.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiouy")

# Step 1b: doubled final consonants that lose one letter.
_UNDOUBLE = frozenset(["bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt"])

# Step 2 suffix replacements, applied when the suffix lies in R1.
_STEP2 = {
    "ational": "ate", "tional": "tion", "enci": "ence", "anci": "ance",
    "izer": "ize", "abli": "able", "alli": "al", "entli": "ent", "eli": "e",
    "ousli": "ous", "ization": "ize", "ation": "ate", "ator": "ate",
    "alism": "al", "iveness": "ive", "fulness": "ful", "ousness": "ous",
    "aliti": "al", "iviti": "ive", "biliti": "ble",
}

# Step 3 suffix replacements, applied when the suffix lies in R1.
_STEP3 = {
    "icate": "ic", "ative": "", "alize": "al", "iciti": "ic", "ical": "ic",
    "ful": "", "ness": "",
}

# Step 4 suffixes removed when they lie in R2 ("ion" also needs a preceding s or t).
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for suf in suffixes:
        if word.endswith(suf) and (best is None or len(suf) > len(best)):
            best = suf
    return best


def _region_start(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, from ``start``."""
    i = start
    n = len(word)
    while i < n and word[i] not in _VOWELS:
        i += 1
    while i < n and word[i] in _VOWELS:
        i += 1
    return min(i + 1, n) if i < n else n


def _has_vowel(part: str) -> bool:
    return any(ch in _VOWELS for ch in part)


def _short_syllable_end(word: str) -> bool:
    """Ends consonant-vowel-consonant, the last consonant not w, x or a consonant y."""
    return (
        len(word) >= 3
        and word[-1] not in _VOWELS
        and word[-1] not in "wxY"
        and word[-2] in _VOWELS
        and word[-3] not in _VOWELS
    )


def porter_stem(word: str) -> str:
    """Stem one word; ``None`` and the empty string are returned unchanged."""
    if not word:
        return word
    # A y at the start or after a vowel is a consonant; mark it as 'Y'.
    chars = list(word)
    marked = False
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
            marked = True
    w = "".join(chars)
    p1 = _region_start(w, 0)
    p2 = _region_start(w, p1)

    # Step 1a: plurals.
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]

    # Step 1b: -eed, -ed, -ing.
    if w.endswith("eed"):
        if len(w) - 3 >= p1:
            w = w[:-1]
    else:
        suffix = "ed" if w.endswith("ed") else ("ing" if w.endswith("ing") else None)
        if suffix is not None and _has_vowel(w[: -len(suffix)]):
            w = w[: -len(suffix)]
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w[-2:] in _UNDOUBLE:
                w = w[:-1]
            elif len(w) == p1 and _short_syllable_end(w):
                w += "e"

    # Step 1c: terminal y after a stem with a vowel becomes i.
    if w.endswith(("y", "Y")) and _has_vowel(w[:-1]):
        w = w[:-1] + "i"

    # Step 2 and step 3: longest matching suffix, replaced when in R1.
    for table in (_STEP2, _STEP3):
        suf = _longest_suffix(w, table)
        if suf is not None and len(w) - len(suf) >= p1:
            w = w[: -len(suf)] + table[suf]

    # Step 4: longest matching suffix, removed when in R2.
    suf = _longest_suffix(w, _STEP4)
    if suf is not None and len(w) - len(suf) >= p2:
        if suf != "ion" or w[: -3].endswith(("s", "t")):
            w = w[: -len(suf)]

    # Step 5a: final e.
    if w.endswith("e"):
        stem = w[:-1]
        if len(stem) >= p2 or (len(stem) >= p1 and not _short_syllable_end(stem)):
            w = stem

    # Step 5b: final ll in R2 loses one l.
    if w.endswith("ll") and len(w) - 1 >= p2:
        w = w[:-1]

    return w.replace("Y", "y") if marked else w
