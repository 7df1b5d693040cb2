"""Finds licence statements in texts with ordered signature rules.

Rules read a text's words in lower case, joined by single spaces, so that line breaks and
punctuation don't matter. Each rule has keywords and runs only on texts that have one of them.
Where detections overlap, one of a better rank hides those that lie inside it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.words import words_of


@dataclass(frozen=True)
class Licence:
    """A licence by its short identifier, the words of which any mention has one, and a pattern of its names."""

    label: str
    keywords: str
    name: str
    identifier: str


LICENCES = (
    Licence("mit", "mit expat", "(expat|mit)( x11)?", "mit"),
    Licence("mit-0", "attribution", "mit no attribution", "mit 0"),
    Licence("apache-2", "apache", "apache( software)?( license)?( version)? v?2( 0)?", "apache 2 0"),
    Licence("apache-1.1", "apache", "apache( software)?( license)?( version)? v?1 1", "apache 1 1"),
    Licence("agpl-3", "affero agpl", "(gnu )?(affero general public license|agpl)( version)? v?3( 0)?", "agpl 3 0( only| or later)?"),
    Licence("lgpl-3", "lesser lgpl", "(gnu )?(lesser general public license|lgpl)( version)? v?3( 0)?", "lgpl 3 0( only| or later)?"),
    Licence("lgpl-2.1", "lesser lgpl", "(gnu )?(lesser general public license|lgpl)( version)? v?2 1", "lgpl 2 1( only| or later)?"),
    Licence("lgpl-2", "library lgpl", "(gnu )?(library general public license|lgpl)( version)? v?2( 0)?", "lgpl 2 0( only| or later)?"),
    Licence("gpl-3", "general gpl gplv3", "(gnu )?(general public license|gpl)( gpl)?( version)? ?v?3( 0)?", "gpl 3 0( only| or later)?"),
    Licence("gpl-2", "general gpl gplv2", "(gnu )?(general public license|gpl)( gpl)?( version)? ?v?2( 0)?", "gpl 2 0( only| or later)?"),
    Licence("gfdl", "documentation gfdl", "(gnu )?(free documentation license|gfdl)( version 1 [123])?", "gfdl 1 [123]( only| or later)?"),
    Licence("bsd-2-clause", "bsd", "((2|two) clause|simplified|freebsd) bsd|bsd (2|two) clause", "bsd 2 clause"),
    Licence("bsd-3-clause", "bsd", "((3|three) clause|new|revised|modified) bsd|bsd (3|three) clause", "bsd 3 clause"),
    Licence("bsd-4-clause", "bsd", "((4|four) clause|original) bsd|bsd (4|four) clause", "bsd 4 clause"),
    Licence("0bsd", "bsd 0bsd", "zero clause bsd|0bsd", "0bsd"),
    Licence("mpl-2", "mozilla mpl", "(mozilla public license|mpl)( version)? v?2( 0)?", "mpl 2 0"),
    Licence("mpl-1.1", "mozilla mpl", "(mozilla public license|mpl)( version)? v?1 1", "mpl 1 1"),
    Licence("epl-2", "eclipse epl", "(eclipse public license|epl)( version)? v?2( 0)?", "epl 2 0"),
    Licence("epl-1", "eclipse epl", "(eclipse public license|epl)( version)? v?1( 0)?", "epl 1 0"),
    Licence("eupl", "european eupl", "(european union public license|eupl)( version)?( v?1 [12])?", "eupl 1 [12]"),
    Licence("cddl", "distribution cddl", "(common development and distribution license|cddl)( version)?( v?1 [01])?", "cddl 1 [01]"),
    Licence("cc-by-nc-nd", "cc creative", "(cc|creative commons) (by nc nd|attribution non ?commercial no ?derivatives)( [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    Licence("cc-by-nc-sa", "cc creative", "(cc|creative commons) (by nc sa|attribution non ?commercial share ?alike)( [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    Licence("cc-by-nc", "cc creative", "(cc|creative commons) (by nc|attribution non ?commercial)( [1-4] [05])?", "cc by nc [1-4] [05]"),
    Licence("cc-by-nd", "cc creative", "(cc|creative commons) (by nd|attribution no ?derivatives)( [1-4] [05])?", "cc by nd [1-4] [05]"),
    Licence("cc-by-sa", "cc creative", "(cc|creative commons) (by sa|attribution share ?alike)( [1-4] [05])?", "cc by sa [1-4] [05]"),
    Licence("cc-by", "cc creative", "(cc|creative commons) (by|attribution)( [1-4] [05])?", "cc by [1-4] [05]"),
    Licence("cc0", "cc0 creative", "(creative commons )?(cc0|zero)( 1 0)?( universal)?", "cc0 1 0"),
    Licence("isc", "isc", "isc", "isc"),
    Licence("zlib", "zlib", "zlib( libpng)?", "zlib"),
    Licence("boost", "boost bsl", "boost software( license)?( version)?( 1 0)?", "bsl 1 0"),
    Licence("artistic-2", "artistic", "artistic( license)?( version)? v?2( 0)?", "artistic 2 0"),
    Licence("unlicense", "unlicense", "unlicense", "unlicense"),
    Licence("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    Licence("postgresql", "postgresql", "postgresql", "postgresql"),
    Licence("python-2", "python", "(python software foundation|python)( license)?( version)? v?2( 0)?", "python 2 0"),
    Licence("php-3", "php", "php( license)?( version)? v?3( 01?)?", "php 3 01?"),
    Licence("ofl", "font ofl", "(sil )?(open font license|ofl)( version)?( 1 1)?", "ofl 1 1"),
    Licence("odbl", "database odbl", "(open (data commons open )?database license|odbl)( version)?( v?1 0)?", "odbl 1 0"),
    Licence("openrail", "openrail rail", "(creativeml )?open ?rail( m)?", "openrail"),
    Licence("gpl", "general gpl", "(gnu )?(general public license|gpl)", "gpl"),
    Licence("lgpl", "lesser lgpl", "(gnu )?(lesser general public license|lgpl)", "lgpl"),
    Licence("apache", "apache", "apache( software)?", "apache"),
    Licence("bsd", "bsd", "bsd( style)?", "bsd"),
    Licence("creative-commons", "creative", "creative commons", "cc"),
)

#: Sentences that name a licence, and how sure each makes it that the text is under it.
SENTENCES = (
    ("spdx license identifier ({identifier})", 1.0),
    ("(dual )?licensed( to you)? under( the terms of)?( the| an?)? ({name})( license)?", 1.0),
    ("(released|distributed|published|available|provided|redistribute it|modify it) under( the terms of)?( the| an?)? ({name})( license)?", 0.9),
    ("(subject to|governed by|in accordance with)( the terms of)?( the| an?)? ({name})( license)?", 0.8),
    ("license (is )?(the )?({name})( license)?", 0.7),
    ("({name}) licensed?", 0.5),
)

#: Fixed phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Signature:
    """A rule. A detection hides those of a higher ``rank`` inside it; nothing hides rank 0, the fixed phrases."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    confidence: float
    rank: int


def _pattern(words: str) -> re.Pattern:
    return re.compile(f" (?:{words})(?= )".replace("license", "licen[cs]e").encode())


@functools.cache
def signatures() -> tuple[Signature, ...]:
    """The fixed phrases and every licence in every sentence. Exact versions come before their families."""
    fixed = [Signature(label, (b" %s " % max(words.split(), key=len).encode(),), re.compile(f" {words}(?= )".encode()), 1.0, 0)
             for words, label in PHRASES.items()]
    named = [(sentence.format(name=licence.name, identifier=licence.identifier), sure, licence)
             for sentence, sure in SENTENCES for licence in LICENCES]
    return (*fixed, *(Signature(licence.label, tuple(b" %s " % k.encode() for k in licence.keywords.split()), _pattern(words), sure, rank)
                      for rank, (words, sure, licence) in enumerate(named, start=1)))


def detect(words: bytes, rules: Sequence[Signature]) -> list[tuple[int, int, Signature]]:
    """(start, end, rule) of what ``rules`` find in ``words``, which single spaces separate and
    surround, without the detections that others hide."""
    present = functools.cache(words.__contains__)
    found = sorted(((m.start(), m.end(), rule) for rule in rules if any(map(present, rule.keywords))
                    for m in rule.pattern.finditer(words)), key=lambda d: (d[2].rank, d[0]))
    kept: list[tuple[int, int, Signature]] = []
    for start, end, rule in found:
        if rule.rank == 0 or not any(a <= start and end <= b for a, b, _ in kept):
            kept.append((start, end, rule))
    return kept


FOUND = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                            ("confidence", pa.float64()), ("fixed_phrase", pa.bool_())]))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, ``n_words`` and ``licences``: the licences its whole text names, each with the
    places of its first and last word (from 0), a confidence, and whether a fixed phrase named it.

    One pass without a shuffle; a task holds one batch of texts. A null text has no words,
    repeated rows stay repeated, other columns are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signatures()
        keywords = {keyword for rule in rules for keyword in rule.keywords}
        for batch in batches:
            counts, licences = [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                joined, found = b" %s " % b" ".join(words), []
                if any(keyword in joined for keyword in keywords):
                    for start, end, rule in detect(joined, rules):
                        first = joined.count(b" ", 0, start)
                        found.append({"label": rule.label, "first_word": first, "confidence": rule.confidence,
                                      "last_word": first + joined.count(b" ", start, end) - 1, "fixed_phrase": rule.rank == 0})
                counts.append(len(words))
                licences.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(licences, FOUND)],
                                             names=[id_col, "n_words", "licences"])

    fields = "label: string, first_word: bigint, last_word: bigint, confidence: double, fixed_phrase: boolean"
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        scan, f"`{id_col}` {id_type}, n_words bigint, licences array<struct<{fields}>>")
