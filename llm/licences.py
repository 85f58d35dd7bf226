"""Licence recognition: sentences to identifiers, identifier sequences to licences.

Comment marks are dropped and wrapped lines joined, then a text is cut into
sentences.  Each sentence, in lower case and with single spaces for everything
but letters, digits, dots and hyphens, is matched with the known licence
sentences and becomes that sentence's identifier.  Ordered rules then look for
identifier sequences; a rule takes the identifiers it matches, so that a later,
more general rule doesn't count them again.  The names after an SPDX tag are
licences as they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences: identifier, and a pattern for the normalised sentence.
SENTENCES = {
    "denied": r"\b(not|never|nor|isn t|aren t|wasn t) (be |been |being )?(released |licensed |distributed |available |covered )+(under|by) ",
    "verbatim": r"permitted to copy and distribute verbatim( or modified)? copies of this license document",
    "secondary": r"secondary licenses?\b",
    "apache2": r"apache (software )?license,? v?(ersion )?2(\.0)?\b",
    "apache2-use": r"you may not use this file except in compliance with the license",
    "apache2-copy": r"you may obtain a copy of the license at",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "boost-grant": r"(boost software license|obtaining a copy of the software and accompanying documentation covered by this license)",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice .*shall be included",
    "mit": r"\bmit license\b",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advert": r"all advertising materials mentioning features or use of this software must display",
    "bsd-name": r"neither the names? of .* used to endorse or promote products",
    "bsd3": r"\b(3-clause bsd|bsd 3-clause|(new|revised|modified) bsd) license",
    "bsd2": r"\b(2-clause bsd|bsd 2-clause|simplified bsd|freebsd) license",
    "bsd": r"\bbsd( 4-clause)?(-style)? license",
    "asis": r"(is provided|distributed on an|provided by .*) as is\b",
    "gfdl": r"gnu free documentation license",
    "agpl3": r"(gnu affero general public license|\bagpl)( as published by the free software foundation either)? ?-?v?(ersion )?3",
    "agpl": r"gnu affero general public license",
    "lgpl": r"gnu (lesser|library) general public license|\blgpl\b",
    "gpl3": r"(gnu general public license|\bgpl)( as published by the free software foundation either)? ?-?v?(ersion )?3"
    r"|version 3 of the gnu general public license",
    "gpl2": r"(gnu general public license|\bgpl)( as published by the free software foundation either)? ?-?v?(ersion )?2"
    r"|version 2 of the gnu general public license",
    "gpl": r"gnu general public license",
    "mpl2": r"mozilla public license,? v?(ersion )?(\. )?2",
    "mpl": r"mozilla public license",
    "epl2": r"eclipse public license,? -? ?v?(ersion )?(\. )?2",
    "epl": r"eclipse public license",
    "artistic": r"\bartistic license",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc-by-nc": r"(\bcc[ -]by-nc|creative commons attribution-? ?non-?commercial)",
    "cc-by-sa": r"(\bcc[ -]by-sa|creative commons attribution-? ?share-? ?alike)",
    "cc-by": r"(\bcc[ -]by|creative commons attribution)( |$)",
    "cc0": r"(\bcc0\b|dedicated to the public domain)",
    "reserved": r"all rights reserved",
    "copyright": r"^(portions )?copyright ",
    "other": r"^(licensed|released|distributed) under ",
}
# What the text of a licence of the GNU family may mention after its title.
_GNU = "(copyright|verbatim|asis|other|reserved|denied|a?gpl3?|gpl2|lgpl|gfdl|cc-by-sa)"
# Ordered rules: licence, and the identifiers that show it, one or more in sequence.
RULES = [
    ("GFDL", f"gfdl,(copyright,)*verbatim(,{_GNU})*"),
    ("AGPL-3.0", f"agpl3,(copyright,)*verbatim(,{_GNU})*"),
    ("LGPL", f"lgpl,(copyright,)*verbatim(,{_GNU})*"),
    ("GPL-3.0", f"gpl3,(copyright,)*verbatim(,{_GNU})*"),
    ("GPL-2.0", f"gpl2,(copyright,)*verbatim(,{_GNU})*"),
    ("GPL", f"gpl,(copyright,)*verbatim(,{_GNU})*"),
    ("Apache-2.0", "apache2(,apache2-use)?(,apache2-copy)?(,apache2)*(,asis)?"),
    ("BSL-1.0", "boost-grant(,boost-grant)*(,asis)?"),
    ("MIT", "(mit,)?((copyright|reserved),)*mit-grant(,mit-notice)?(,asis)?"),
    ("ISC", "isc-grant(,asis)?"),
    ("Zlib", "(asis,)?zlib-grant"),
    ("BSD-4-Clause", "bsd-grant(,bsd-source)?(,bsd-binary)?,bsd-advert(,bsd-name)?(,asis)?"),
    ("BSD-3-Clause", "((bsd3|bsd),)?((copyright|reserved),)*bsd-grant(,bsd-source)?(,bsd-binary)?,bsd-name(,asis)?"),
    ("BSD-2-Clause", "((bsd2|bsd),)?((copyright|reserved),)*bsd-grant(,bsd-source)?(,bsd-binary)?(,asis)?"),
    ("MIT", "mit"),
    ("BSD-3-Clause", "bsd3"),
    ("BSD-2-Clause", "bsd2"),
    ("BSD", "bsd"),
    ("AGPL-3.0", "agpl3(,agpl)*"),
    ("AGPL", "agpl"),
    ("LGPL", "lgpl"),
    ("GPL-3.0", "(gpl,)?gpl3(,asis)?(,gpl)*"),
    ("GPL-2.0", "(gpl,)?gpl2(,asis)?(,gpl)*"),
    ("GPL", "gpl"),
    ("MPL-2.0", "mpl2(,(mpl|secondary|copyright|asis))*"),
    ("MPL", "mpl"),
    ("EPL-2.0", "epl2(,epl)*"),
    ("EPL", "epl"),
    ("GFDL", "gfdl"),
    ("Artistic", "artistic"),
    ("Unlicense", "unlicense"),
    ("CC-BY-NC", "cc-by-nc"),
    ("CC-BY-SA", "cc-by-sa"),
    ("CC-BY", "cc-by"),
    ("CC0", "cc0"),
    ("unknown licence", "other"),
    ("all rights reserved", "(copyright,)*reserved"),
]
# What any known sentence has; texts without it are not cut into sentences.
_HINT = (
    r"(?i)licen[cs]e|copyright|rights reserved|permission|permitted|redistribut|endorse|advertising materials"
    r"|cc[ -]by|cc0|creative commons|public domain|warrant|\bas is\b|gpl"
)
# Marks that begin or end a line of a comment.
_COMMENT_MARKS = r"(?m)^[ \t]*(//+|/?\*+|#+|;+|--+|<!--|%+|>+)[ \t]?|[ \t]*(\*+/|-->)[ \t]*$"
# Where a sentence ends: at its stop, an empty line, or before a line that opens a new notice.
_SENTENCE_END = (
    r"[.;:!?][\"')]*\s+|\n\s*\n"
    r"|\n\s*(?=(portions )?copyright:?,? (\(c\)|©|[0-9])|all rights reserved|(licensed|released|distributed) under"
    r"|permission (is|to) |redistribution and |th(is|e) (software|program|file|project|work) is )"
)
_SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"


def _sentence_id(sentence: Column) -> Column:
    found = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES.items()):
        found = F.when(sentence.rlike(pattern), name).otherwise(found)
    return found


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known licence sentences in a text, in order."""
    untagged = F.regexp_replace(F.regexp_replace(text, _SPDX_TAG, "\n\n"), r"\r\n?", "\n")
    lines = F.regexp_replace(F.lower(untagged), _COMMENT_MARKS, "")
    plain = F.transform(F.split(lines, _SENTENCE_END), lambda s: F.trim(F.regexp_replace(s, r"[^a-z0-9.-]+", " ")))
    known = F.filter(plain, lambda s: s.rlike(_HINT))
    ids = F.filter(F.transform(known, _sentence_id), lambda i: i.isNotNull())
    return F.when(text.rlike(_HINT), ids).otherwise(F.array().cast("array<string>"))


def tagged_licences(text: Column) -> Column:
    """The licences named after SPDX tags, exceptions left out."""
    named = F.regexp_extract_all(text, F.lit(_SPDX_TAG), F.lit(1))
    named = F.transform(named, lambda s: F.regexp_replace(s, r"(?i)\bWITH\s+\S+", " "))
    names = F.flatten(F.transform(named, lambda s: F.regexp_extract_all(s, F.lit(r"([A-Za-z0-9][A-Za-z0-9.+-]*)"), F.lit(1))))
    return F.filter(names, lambda name: ~F.upper(name).isin("AND", "OR"))


def with_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids`` and ``licences``, the licences that each text names.

    ``licences`` is ordered by rule, then come those of SPDX tags, without
    repeats.  Null and empty texts, and texts without a licence sentence or
    tag, have none.  Texts of any length are read whole, repeated rows get the
    same, and an empty table stays empty.  Columns already so named are
    replaced.
    """
    df = df.withColumn("sentence_ids", F.coalesce(sentence_ids(F.col(text)), F.array().cast("array<string>")))
    left, found = F.concat(F.lit(","), F.array_join("sentence_ids", ","), F.lit(",")), []
    state = "__licence_ids"
    df = df.withColumn(state, left)
    marks = F.col(state)
    for licence, pattern in RULES:
        rule = f"(?<=,){pattern}(?=,)"
        found.append(F.when(marks.rlike(rule), licence))
        marks = F.regexp_replace(marks, rule, "-")
    none = F.array().cast("array<string>")
    ruled = F.when(F.size("sentence_ids") > 0, F.array_compact(F.array(*found))).otherwise(none)
    licences = F.array_distinct(F.concat(ruled, F.coalesce(tagged_licences(F.col(text)), none)))
    return df.withColumn("licences", licences).drop(state)
