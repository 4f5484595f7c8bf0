"""Detect the licences declared in texts using sentence matching.

Each sentence is normalised and mapped to the identifiers of the known licence sentences in it. The
identifier sequence is then matched against ordered rules (German et al., "A Sentence-Matching
Method for Automatic License Identification of Source Code Files", 2010). This distinguishes
licences that share most of their wording and avoids treating a mere mention as a licence grant.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.batches import Columns, with_arrow_columns
from dosetally.llm.licence_rules import CUES, KINDS, OTHER, RULES, SENTENCES, Rule

# A full stop after an initial or one of these abbreviations is not a sentence boundary.
_ABBREVIATIONS = ("[a-z]", "co", "corp", "inc", "ltd")
_FULL_STOP = "[.!?]" + "".join(rf"(?<!\b{word}\.)" for word in _ABBREVIATIONS) + r"\s"
# Licence texts are hard-wrapped, so split on blank lines, not newlines. Tags end at the line end.
_LICENCE_TAG = re.compile(
    r"(?im:(?:spdx-license-identifier|^[^\w\n]{0,8}licen[cs]e):.*)"
)
_SENTENCE_END = re.compile(rf"(?i){_FULL_STOP}|\n[^\w\n]*\n|({_LICENCE_TAG.pattern})")
_NON_WORD = re.compile(r"(?:(?!(?<=\d)\.\d)[\W_])+")
_NEGATION = re.compile(r"\b(?:not|never|no longer|\w+n t)(?: \w+){0,2} $")

_RESULT_SCHEMA = "licences array<string>, licence string, licence_kind string, licence_sentences array<string>"


class LicenceRecogniser:
    """Match licences using sentence patterns, ordered rules and a keyword prefilter (``cues``)."""

    def __init__(
        self,
        sentences: Mapping[str, str] = SENTENCES,
        rules: Sequence[Rule] = RULES,
        cues: str = CUES,
    ) -> None:
        self.cues = re.compile(f"(?i){cues}")
        self._identifiers = list(sentences)
        self._rules = rules
        alternatives = "|".join(f"({pattern})" for pattern in sentences.values())
        self._known = re.compile(rf"\b(?:{alternatives})\b")

    def identify(self, text: str) -> list[str]:
        """Return sentence identifiers in order (``OTHER`` if unknown), collapsing repeated runs."""
        identifiers = []
        for sentence in filter(None, _SENTENCE_END.split(text)):
            if self.cues.search(_casefold_nfkc(sentence)) and (
                matched_ids := self._known_in(normalise(sentence))
            ):
                identifiers += matched_ids
            elif _has_four_letters(sentence):
                identifiers.append(OTHER)
        return [name for name, _ in groupby(identifiers)]

    def match(self, identifiers: Sequence[str]) -> list[Rule]:
        """Return the rules that match the identifier sequence, in text order."""
        remaining: list[str | None] = list(identifiers)
        unique_ids, matches = set(identifiers), {}
        for rule in self._rules:
            if unique_ids.issuperset(rule.sentences):
                size = len(rule.sentences)
                for start in range(len(remaining)):
                    if tuple(remaining[start : start + size]) == rule.sentences:
                        matches[start], remaining[start : start + size] = (
                            rule,
                            [None] * size,
                        )
        return [matches[start] for start in sorted(matches)]

    def _known_in(self, sentence: str) -> list[str]:
        """Return non-negated sentence identifiers. A missing full stop can result in several."""
        identifiers = []
        for match in self._known.finditer(sentence):
            prefix = sentence[max(match.start() - 60, 0) : match.start()]
            if not (
                match[0].startswith(("under", "subject")) and _NEGATION.search(prefix)
            ):
                identifiers.append(self._identifiers[match.lastindex - 1])
        return identifiers


def normalise(sentence: str) -> str:
    """Case-fold a sentence and strip comment markers, punctuation and line breaks."""
    if _LICENCE_TAG.match(sentence):
        # Treat every licence in an expression such as "MIT OR ISC" as a grant, not just the first.
        sentence = re.sub(r" (OR|AND) ", r" \1 under ", sentence)
    casefolded = _casefold_nfkc(sentence).replace("licenc", "licens")
    return _NON_WORD.sub(" ", re.sub(r"(?<=\d)\+", " or later", casefolded)).strip()


def scan_licences(
    docs: DataFrame,
    recogniser: LicenceRecogniser | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full and add its declared ``licences`` and the most restrictive one.

    ``licences`` is deduplicated and in text order, and ``licence_sentences`` lists the matched
    sentence identifiers. ``licence`` and ``licence_kind`` describe the most restrictive licence,
    with ties going to the first. Null or empty texts and texts with no licence get empty lists and
    nulls. Rows are processed independently, including duplicates. Other columns are preserved
    unless an output column overwrites them. Empty input produces empty output.
    """
    recogniser = recogniser or LicenceRecogniser()

    def scan_text(text: str) -> tuple:
        identifiers = recogniser.identify(text)
        rules = recogniser.match(identifiers)
        strictest = min(
            rules, key=lambda rule: KINDS.index(rule.kind), default=(None, None)
        )
        licences = list(dict.fromkeys(rule.licence for rule in rules))
        return licences, *strictest[:2], [name for name in identifiers if name != OTHER]

    def scan_batch(texts: pa.Array) -> Columns:
        rows = [scan_text("")] * len(texts)
        casefolded = pa.array(
            [_casefold_nfkc(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        has_cue = pc.match_substring_regex(casefolded, recogniser.cues.pattern)
        for row in np.flatnonzero(has_cue):
            rows[row] = scan_text(texts[row].as_py())
        return dict(
            zip(
                ["licences", "licence", "licence_kind", "licence_sentences"], zip(*rows)
            )
        )

    return with_arrow_columns(
        docs, scan_batch, [F.make_valid_utf8(text_column)], _RESULT_SCHEMA
    )


def _casefold_nfkc(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _has_four_letters(sentence: str) -> bool:
    """Check for at least four letters, to exclude list numbers and separator lines."""
    return any(islice(filter(str.isalpha, sentence), 3, None))
