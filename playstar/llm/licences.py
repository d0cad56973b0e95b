"""Licence statements in documents, recognised sentence by sentence.

Each sentence is normalised (lower case, letters and digits only) and looked
up among known licence sentences. A licence is found where the known
sentences of one of its rules follow each other in that order; other
sentences may stand between. Sentences are taken both across line breaks, for
wrapped texts, and within lines, for notices that stand below other text.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that licences go by, in "Licensed under the ..." and the like.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("CC BY 4.0",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0",),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0",),
    "Unlicense": ("Unlicense",),
}

# Identifiers for lines such as "SPDX-License-Identifier: MIT", besides those above.
MORE_IDS = ("GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "AGPL-3.0-or-later")

_PUBLISHED = "as published by the Free Software Foundation"
_OR_LATER = "of the License, or (at your option) any later version."

# Sentences of licence texts and of the notices that stand in files, by
# identifier. A colon or semicolon ends a sentence, too.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "free-program": "This program is free software:",
    "free-library": "This library is free software:",
    "gnu-terms": f"you can redistribute it and/or modify it under the terms of the GNU General Public License {_PUBLISHED};",
    "gnu2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    f"version 2 {_PUBLISHED}.",
    "gnu-lesser-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    f"License {_PUBLISHED};",
    "version2-later": f"either version 2 {_OR_LATER}",
    "version21-later": f"either version 2.1 {_OR_LATER}",
    "gnu3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
    f"{_PUBLISHED}, either version 3 {_OR_LATER}",
    "gnu-lesser3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    f"License {_PUBLISHED}, either version 3 {_OR_LATER}",
    "gnu-affero3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
    f"License {_PUBLISHED}, either version 3 {_OR_LATER}",
    "mozilla-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "mozilla-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at "
    "https://mozilla.org/MPL/2.0/.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc0-grant": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
    "neighboring rights to this software to the public domain worldwide.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission.",
}
SENTENCES |= {f"{licence} named {i}": f"Licensed under the {name}." for licence, own in NAMES.items() for i, name in enumerate(own)}
SENTENCES |= {f"{licence} tagged": f"SPDX-License-Identifier: {licence}" for licence in (*NAMES, *MORE_IDS)}

# Licence, and the sentences that state it, in order.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("GPL-2.0-only", ("free-program", "gnu2-terms")),
    ("GPL-2.0-or-later", ("free-program", "gnu-terms", "version2-later")),
    ("GPL-3.0-or-later", ("free-program", "gnu3-terms")),
    ("LGPL-2.1-or-later", ("free-library", "gnu-lesser-terms", "version21-later")),
    ("LGPL-3.0-or-later", ("gnu-lesser3-terms",)),
    ("AGPL-3.0-or-later", ("free-program", "gnu-affero3-terms")),
    ("MPL-2.0", ("mozilla-terms", "mozilla-copy")),
    ("ISC", ("isc-grant",)),
    ("CC0-1.0", ("cc0-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    *((licence, (f"{licence} named {i}",)) for licence, own in NAMES.items() for i in range(len(own))),
    *((licence, (f"{licence} tagged",)) for licence in (*NAMES, *MORE_IDS)),
)

_END = r"(?<!Identifier)[.:;!?](?=\s|$)"
_ACROSS_LINES = rf"{_END}|\n\s*\n"
_WITHIN_LINES = rf"{_END}|\n"
_NOT_WORDS = r"[^\p{L}\p{N}]+"
# Ways to begin a statement that names the licence; they count as one.
_LEAD = (
    r"^(?:(?:this|the) (?:project|work|program|software|library|package|code|file|repository|dataset|text) is )?"
    r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of the )?"
)


def normalised(text: Column) -> Column:
    """Lower case, with one space for each run of other than letters and
    digits; statements that name their licence begin alike."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(text), _NOT_WORDS, " ")), _LEAD, "licensed under ")


def known_sentences(text: Column, ends: str, sentences: dict[str, str]) -> Column:
    """The known sentences of a text in order: their number among all its
    sentences, from 0, and their identifier."""
    names = F.create_map(*chain.from_iterable((normalised(F.lit(s)), F.lit(i)) for i, s in sentences.items()))

    def known(sentence: Column, at: Column) -> Column:
        return F.struct(at.alias("sentence"), F.element_at(names, normalised(sentence)).alias("id"))

    return F.filter(F.transform(F.split(text, ends), known), lambda x: x["id"].isNotNull())


def scan_licences(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """Per row of ``docs``: doc_id, licences (sorted names, each once) and
    evidence, the known sentences found. Null and empty texts have neither.
    Other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        known_sentences(text, _ACROSS_LINES, sentences).alias("wrapped"),
        known_sentences(text, _WITHIN_LINES, sentences).alias("lined"),
    )

    def states(ids: Column, rule: tuple[str, ...]) -> Column:
        return ids.rlike("".join(f"<{i}>.*" for i in rule))

    def sequence(column: str) -> Column:
        return F.concat(F.lit("<"), F.array_join(F.col(f"{column}.id"), "><"), F.lit(">"))

    named = [F.when(states(sequence("wrapped"), ids) | states(sequence("lined"), ids), F.lit(name)) for name, ids in rules]
    more = F.size("wrapped") > F.size("lined")
    return found.select(
        "doc_id",
        F.sort_array(F.array_distinct(F.array_compact(F.array(*named)))).alias("licences"),
        F.when(more, F.col("wrapped")).otherwise(F.col("lined")).alias("evidence"),
    )
