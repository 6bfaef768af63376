"""License notices in texts.

An inverted index leads from single words to the templates and places that hold them. It has so
many words of each template that a text without any of them lacks too much of the template to be
reported, so no notice is lost. Where a text holds such a word, the template is aligned with the
words there in a narrow band, so that inserted, missing and changed words are allowed, and the share
of its words found is reported.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opsframe.llm.leaks import template
from opsframe.llm.words import Words, slices, split_words

#: Names and versions of licenses; an empty version stands for a notice that gives none.
FAMILIES = {
    "GPL": (["GNU General Public License", "GPL"], ["", "1.0", "2.0", "3.0"]),
    "LGPL": (["GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License", "LGPL"], ["", "2.0", "2.1", "3.0"]),
    "AGPL": (["GNU Affero General Public License", "Affero General Public License", "AGPL"], ["", "1.0", "3.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["", "1.1", "1.2", "1.3"]),
    "Apache": (["Apache License", "Apache Software License"], ["", "1.0", "1.1", "2.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["", "1.0", "1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["", "1.0", "2.0"]),
    "CDDL": (["Common Development and Distribution License", "CDDL"], ["", "1.0", "1.1"]),
    "EUPL": (["European Union Public License", "EUPL"], ["", "1.0", "1.1", "1.2"]),
    "Artistic": (["Artistic License"], ["", "1.0", "2.0"]),
    "BSL": (["Boost Software License"], ["", "1.0"]),
}
#: How full texts begin.
TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
}
#: Parts of Creative Commons licenses, with their spellings in full.
CONDITIONS = {"BY": ["Attribution"] * 2, "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share-Alike"], "ND": ["NoDerivatives", "No-Derivatives"]}
VERSIONS = "1 1.1 1.2 1.3 2 2.1 2.5 3 4".split()
#: Abbreviated names, which may also follow a name in full.
SHORT = "gpl lgpl agpl gfdl mpl epl cddl eupl".split()
#: Words that tell licenses apart. A notice must have just those of its template, in their order.
TELLING = [
    *SHORT,
    *"gnu lesser library affero free documentation apache mozilla eclipse development european artistic boost".split(),
    *"mit bsd isc zlib 0bsd clause cc0 nc sa nd noncommercial non commercial sharealike share alike noderivatives no derivatives".split(),
    *VERSIONS,
]
#: Other spellings of a word.
SPELLINGS = {f"{v}{number}{later}": version for version in VERSIONS for v in ("", "v") for number in {version, version if "." in version else f"{version}.0"} for later in ("", "+")}
SPELLINGS |= {"licence": "license", "licenced": "licensed", "noderivs": "noderivatives", "derivs": "derivatives", "derivative": "derivatives"}


def common_notices() -> dict[str, list[str]]:
    """Notices by which works are put under common licenses, and titles and clauses of their full texts."""
    notices: dict[str, list[str]] = {
        "MIT": [
            "Released under the MIT License.",
            "under MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        ],
        "BSD": [
            "Released under the BSD License.",
            "under BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        ],
        "BSD-2-Clause": ["under BSD 2-Clause License", "under 2-Clause BSD License", "SPDX-License-Identifier: BSD-2-Clause"],
        "BSD-3-Clause": ["under BSD 3-Clause License", "under 3-Clause BSD License", "SPDX-License-Identifier: BSD-3-Clause"],
        "Apache-2.0": ["Licensed under Apache 2.0", "Released under Apache 2.0"],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "ISC": [
            "Released under the ISC License.",
            "under ISC License",
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        ],
        "Zlib": ["Released under the zlib License.", "under zlib License", "SPDX-License-Identifier: Zlib"],
        "Unlicense": ["This is free and unencumbered software released into the public domain."],
        "Public-Domain": ["released into the public domain", "dedicated to the public domain", "This work is in the public domain."],
        "CC0-1.0": [
            "Licensed under CC0 1.0.",
            "under CC0",
            "CC0 1.0 Universal",
            "SPDX-License-Identifier: CC0-1.0",
            "creativecommons.org/publicdomain/zero/1.0",
            "has waived all copyright and related or neighboring rights to",
        ],
        "All-Rights-Reserved": ["All rights reserved."],
    }
    for name, title in TITLES.items():
        notices.setdefault(name, []).append(title)
    for family, (names, versions) in FAMILIES.items():
        for version in versions:
            own = notices.setdefault(f"{family}-{version}" if version else family, [])
            for name in names:
                given = f"{name}, Version {version}" if version else name
                own += [f"This work is licensed under the {given}.", f"Licensed under the {given}."]
                if version or not name.isupper():
                    own.append(f"under {name} {version}")
                else:
                    own += [f"{verb} under the {name}" for verb in ("Released", "Distributed", "available")]
                if version and name.isupper():
                    own += [f"under {name}v{number}{later}" for number in {version, version.removesuffix(".0")} for later in ("", "+")]
                if name.startswith("GNU"):
                    either = f", either version {version} of the License" if version else ""
                    own.append(f"under the terms of the {name} as published by the Free Software Foundation{either}")
            if version:
                own.append(f"SPDX-License-Identifier: {family}-{version}")
    for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
            full = {" ".join(["Creative Commons", *(CONDITIONS[part][k] for part in parts.split("-"))]) for k in (0, 1)}
            own = notices.setdefault(f"CC-{parts}-{version}".rstrip("-"), [])
            own += [f"Licensed under CC {parts} {version}.", f"under CC {parts} {version}", f"creativecommons.org/licenses/{parts}/{version}"]
            own += [text for name in sorted(full) for text in (f"licensed under a {name} {version} International License", f"under {name} {version}")]
            if version:
                own += [f"SPDX-License-Identifier: CC-{parts}-{version}", *(f"{name} {version} International Public License" for name in sorted(full))]
    return notices


NOTICES = common_notices()

#: Words so frequent in any text that templates are looked up by others where they have some.
COMMON = "a all an and any are as by for in is of or the this to under use with without work".split()
FOUND = "doc_id long, license string, coverage double, begin_word int, end_word int"


def spelled(text: Iterable[str]) -> np.ndarray:
    """Hashes of single words."""
    return split_words(pa.array([" ".join(text)])).hash


_GIVEN, _USUAL = spelled(SPELLINGS), spelled(SPELLINGS.values())
_USUAL = _USUAL[np.argsort(_GIVEN)]
_GIVEN.sort()


def parted(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words, also parted at hyphens and slashes, and what each is in its usual spelling."""
    for mark in "-/":
        texts = pc.replace_substring(texts, mark, " ")
    words = split_words(texts)
    values = template(words).value
    place = np.minimum(np.searchsorted(_GIVEN, values), len(_GIVEN) - 1)
    return words, np.where(_GIVEN[place] == values, _USUAL[place], values)


def band_alignment(one: np.ndarray, other: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most words of ``one`` that stand in ``other`` in the same order, within ``band`` words of
    the place ``shift`` further on; also the first and last matched place in ``other``, of the
    shortest such span."""
    best = {offset: (0, -1, -1) for offset in range(-band, band + 1)}
    for place, word in enumerate(one.tolist()):
        row: dict[int, tuple[int, int, int]] = {}
        for offset in range(-band, band + 1):
            at = place + shift + offset
            # Leave out the template's word, or else the text's word; a match extends the diagonal.
            choice = max(best.get(offset + 1, (0, -1, -1)), row.get(offset - 1, (0, -1, -1)))
            if 0 <= at < len(other) and other[at] == word:
                count, first, _ = best[offset]
                choice = max(choice, (count + 1, first if count else at, -at))
            else:
                choice = max(choice, best[offset])
            row[offset] = choice
        best = row
    count, first, last = max(best.values())
    return count, first, -last


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, min_coverage: float = 0.8, band: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each notice found: ``doc_id``, ``license``, ``coverage`` (share of the
    notice's words) and the span of words ``begin_word`` up to ``end_word`` (excluded).

    Case, outer punctuation, hyphens and slashes do not matter. Words that tell licenses apart, such
    as names and versions, must be those of the notice. Full texts are found by their titles or first
    clauses. Of notices that overlap, the one with most words found, less those missing, is kept.
    Null texts hold none.
    """
    names = [name for name, texts in notices.items() for _ in texts]
    known, codes = parted(pa.array([t for texts in notices.values() for t in texts], pa.string()))
    parts = [codes[begin:end] for begin, end in zip(known.offsets[:-1], known.offsets[1:])]
    least = [math.ceil(min_coverage * len(part)) for part in parts]
    # Long words are rare ones.
    rarity = np.where(np.isin(codes, spelled(COMMON)), 0, known.end - known.start)
    index = defaultdict(list)
    for number, part in enumerate(parts):
        rarest = np.argsort(-rarity[known.offsets[number] : known.offsets[number + 1]], kind="stable")
        for place in rarest[: len(part) - least[number] + 1].tolist():
            index[int(part[place])].append((number, place))
    anchors = np.array(sorted(index), np.uint64)
    members = [frozenset(part.tolist()) for part in parts]
    telling = frozenset(spelled(TELLING).tolist())
    short = frozenset(spelled(SHORT).tolist())
    told = [[word for word in part.tolist() if word in telling] for part in parts]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, values = parted(batch.column(text))
            found = defaultdict(set)
            for at in np.flatnonzero(np.isin(values, anchors)).tolist():
                row = int(words.row[at])
                for number, place in index[int(values[at])]:
                    found[row].add((number, at - int(words.offsets[row]) - place))
            rows = []
            for row, candidates in found.items():
                own, aligned = values[words.offsets[row] : words.offsets[row + 1]], []
                plain = own.tolist()
                for number, shift in sorted(candidates):
                    near = plain[max(shift - band, 0) : max(shift + len(parts[number]) + band, 0)]
                    if sum(map(members[number].__contains__, near)) < least[number]:
                        continue
                    count, first, last = band_alignment(parts[number], own, shift, band)
                    own_told = [word for word in plain[first : last + 1] if word in telling and (word in members[number] or word not in short)]
                    if count >= least[number] and own_told == told[number]:
                        aligned.append((len(parts[number]) - 2 * count, -count, first, last + 1, number))
                starts = split_words(batch.column(text).slice(row, 1)).start
                places = np.searchsorted(starts, words.start[words.offsets[row] : words.offsets[row + 1]] - words.text_offsets[row], "right")
                taken: list[tuple[int, int]] = []
                for _, count, first, end, number in sorted(aligned):
                    if all(end <= a or b <= first for a, b in taken):
                        taken.append((first, end))
                        share = -count / len(parts[number])
                        rows.append((batch.column(id)[row].as_py(), names[number], share, int(places[first]) - 1, int(places[end - 1])))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "license", "coverage", "begin_word", "end_word"), r)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()), ("begin_word", pa.int32()), ("end_word", pa.int32())]),
            )

    return docs.select(id, text).mapInArrow(scan, FOUND)
