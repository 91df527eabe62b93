"""Finds license notices in texts, also when some of their words differ.

Texts are read in overlapping windows, sized for each notice.  MinHash bands of
a window retrieve the notices it may hold; the number of bands is chosen so that
a window holding enough of a notice is missed with a stated probability at most.
Exact shingle containment then verifies each retrieved notice.  Notices too short
for a shingle are looked up as they are."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISSED = 1e-4
BAND_ROWS = 2
#: A notice may be spread over so many times its own length by inserted words.
SPREAD = 1.5

#: Notices by which works name their license, by license.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "LGPL-2.1": [
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Licensed under the BSD License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": [
        "Released under CC0 1.0.",
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "All rights reserved": [
        "All rights reserved.",
    ],
}

_LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, ASCII letters lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def shingles(split: list[bytes], words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the word shingles of a text, in order."""
    joined = b" ".join(split)
    starts = [0, *accumulate(len(w) + 1 for w in split)]
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(joined[s:e - 1]) for s, e in zip(starts, starts[words:])], np.uint64)


def bands_needed(similarity: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands of ``rows`` MinHash values with which sets of this similarity
    share none with probability ``missed`` at most."""
    return 1 if similarity >= 1 else ceil(log(missed) / log(1 - similarity ** rows))


@dataclass(frozen=True)
class NoticeIndex:
    """Notices as shingle sets, with the windows and bands that retrieve them."""

    notices: tuple[tuple[str, str], ...]
    containment: float = CONTAINMENT

    @cached_property
    def sets(self) -> list[np.ndarray]:
        return [np.unique(shingles(words_of(text))) for _, text in self.notices]

    @cached_property
    def phrases(self) -> list[tuple[str, bytes, int]]:
        """(license, words, their number) of the notices without a shingle."""
        split = [(name, words_of(text)) for name, text in self.notices]
        return [(name, b" " + b" ".join(words) + b" ", len(words)) for name, words in split if 0 < len(words) < SHINGLE_WORDS]

    def short_matches(self, words: list[bytes]) -> Iterator[tuple[str, float, int, int]]:
        joined = b" " + b" ".join(words) + b" "
        for name, phrase, n in self.phrases:
            at = joined.find(phrase)
            while at >= 0:
                yield name, 1.0, joined.count(b" ", 0, at), n
                at = joined.find(phrase, at + 1)

    @cached_property
    def known(self) -> np.ndarray:
        """All shingles of notices, sorted; a window without any of them has
        no band in common with a notice."""
        return np.unique(np.concatenate([*self.sets, np.zeros(0, np.uint64)]))

    @cached_property
    def factors(self) -> np.ndarray:
        return np.random.default_rng(7).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)

    def signature(self, windows: np.ndarray, bands: int) -> np.ndarray:
        """One key for each window (row of shingles) and band."""
        keys = np.zeros((len(windows), bands), np.uint64)
        for i in range(bands * BAND_ROWS):
            mixed = windows * self.factors[i]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * self.factors[-1 - i]
            keys[:, i // BAND_ROWS] = keys[:, i // BAND_ROWS] * np.uint64(0x9E3779B97F4A7C15) + mixed.min(axis=1)
        return keys

    @cached_property
    def sizes(self) -> dict[int, tuple[int, int, int, dict[tuple[int, int], list[int]]]]:
        """By notice size: window length, step, bands, and notices by band key."""
        out: dict[int, tuple[int, int, int, dict[tuple[int, int], list[int]]]] = {}
        for n, own in enumerate(self.sets):
            if not len(own):
                continue
            step = max(1, len(own) // 4)
            length = ceil(len(own) * SPREAD) + step - 1 if len(own) > 1 else 1
            shared = self.containment * len(own)
            bands = bands_needed(shared / (length + len(own) - shared) if len(own) > 1 else 1.0)
            entry = out.setdefault(len(own), (length, step, bands, {}))
            for band, key in enumerate(self.signature(own[None, :], bands)[0]):
                entry[3].setdefault((band, int(key)), []).append(n)
        return out

    def matches(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, containment, first word, words) of the notices in a text;
        of overlapping matches the best, then the longest and the first."""
        words = words_of(text)
        found, best = shingles(words), list(self.short_matches(words))
        hits = np.flatnonzero(np.isin(found, self.known))
        if not len(hits) and not best:
            return best
        known = np.zeros(len(found) + 1, np.int64)
        known[hits + 1] = 1
        known = np.cumsum(known)
        for size, (length, step, bands, by_key) in self.sizes.items():
            # Windows start at every multiple of the step; those with too few known shingles hold no notice.
            starts = np.unique(np.concatenate([np.maximum(0, hits // step - k) * step for k in range(-(-length // step) + 1)]))
            held = known[np.minimum(starts + length, len(found))] - known[np.minimum(starts, len(found))]
            starts = starts[held >= self.containment * size - 1e-9]
            if not len(starts):
                continue
            padded = np.concatenate([found, np.full(length, np.uint64((1 << 64) - 1))])
            rows = padded[starts[:, None] + np.arange(length)]
            for start, row, keys in zip(starts.tolist(), rows, self.signature(rows, bands)):
                for n in {n for band, key in enumerate(keys.tolist()) for n in by_key.get((band, key), ())}:
                    inside = np.flatnonzero(np.isin(row, self.sets[n]))
                    share = len(np.unique(row[inside])) / len(self.sets[n])
                    if share >= self.containment:
                        best.append((self.notices[n][0], share, int(start + inside[0]),
                                     int(inside[-1] - inside[0]) + SHINGLE_WORDS))
        best.sort(key=lambda m: (-m[1], -m[3], m[2], m[0]))
        kept: list[tuple[str, float, int, int]] = []
        for m in best:
            if not any(m[2] < k[2] + k[3] and k[2] < m[2] + m[3] for k in kept):
                kept.append(m)
        return sorted(kept, key=lambda m: (m[2], m[0]))


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, containment: float = CONTAINMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per license notice found: doc_id, license, containment,
    first_word and n_words.

    A notice is found where at least ``containment`` of its five-word shingles
    stand within ``SPREAD`` times its length, one of fewer than five words where it
    stands unchanged.  A null or empty text has none.  Repeated rows of ``docs`` are reported each.  The notices
    travel with the task; ``docs`` is not shuffled.
    """
    index = NoticeIndex(tuple((name, text) for name, texts in notices.items() for text in texts), containment)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in index.matches(text.as_py())]
            row, name, share, first, words = zip(*found) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()),
                 pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                ["doc_id", "license", "containment", "first_word", "n_words"])

    return rows.mapInArrow(scanned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, "
                                    "containment double, first_word long, n_words long")
