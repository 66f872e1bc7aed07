"""Recognise licences by the sentences they are made of.

A text becomes a row of normalised words, in which known licence sentences are
looked for, however its lines are wrapped, indented or marked as comments.  The
identifiers found, in order, are matched against ordered rules: a rule names the
licence that a run of sentences stands for, and takes those sentences out before
the rules after it are tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to 25 words that name a copyright holder.
HOLDER = r"\S++(?: \S++){0,24}?"
#: How a notice starts, up to the name of the licence.
UNDER_HEAD = "(?:licensed|released|distributed|published|available|provided) under "
UNDER = UNDER_HEAD + "(?:the terms (?:and conditions )?of )?(?:the |an? )?"
#: A notice does not count after these words.
DENIED = r"(?<!\b(?:not|never|no longer|isn t)\s)"
#: How the notices of the GNU licences start, and how they go on after the licence's name.
GNU_TERMS = "you can redistribute it and or modify it under the terms of the "
GNU_PUBLISHED = " as published by the free software foundation"

#: Known licence sentences by identifier, as patterns of normalised words: lower case, letters, digits, and dots and
#: hyphens within words.  A space stands for any gap, a line break for the start or end of a sentence or line.
SENTENCES = {
    "mit-title": ["\n(?:the )?mit license(?: mit)?\n"],
    "mit-notice": [UNDER + "mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction including "
                  "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                  "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                  "the following conditions"],
    "mit-keep": ["the above copyright notice and this permission notice shall be included in all copies or substantial "
                 "portions of the software"],
    "apache-notice": [UNDER + "apache license version 2.0(?: the license)?"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at https? www.apache.org licenses license-2.0"],
    "apache-text": ["apache license version 2.0 january 2004"],
    "bsd-permit": ["redistribution and use in source and binary forms with or without modification are permitted "
                   "provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                   "the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                   "and the following disclaimer in the documentation and or other materials provided with the "
                   "distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                    "or promote products derived from this software without specific prior written permission",
                    f"the names? of {HOLDER} may (?:not )?be used to endorse or promote products derived from this "
                    "software without specific prior written permission"],
    "bsd-advertise": ["all advertising materials mentioning features or use of this software must display the following "
                      "acknowledge?ment"],
    "bsd3-notice": [UNDER + "(?:(?:bsd )?3-clause(?: bsd)?|(?:new|modified|revised) bsd|bsd-3-clause) license",
                    "\n(?:the )?(?:bsd 3-clause|3-clause bsd|new bsd) license\n"],
    "bsd2-notice": [UNDER + "(?:(?:bsd )?2-clause(?: bsd)?|simplified bsd|freebsd|bsd-2-clause) license",
                    "\n(?:the )?(?:bsd 2-clause|2-clause bsd|simplified bsd) license\n"],
    "isc-notice": [UNDER + "isc license", "\n(?:the )?isc license(?: isc)?\n"],
    "isc-grant": ["permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
                  "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                  "copies"],
    "0bsd-grant": ["permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
                   "is hereby granted"],
    "mit0-grant": ["including without limitation the rights to use copy modify merge publish distribute sublicense and or "
                   "sell copies of the software and to permit persons to whom the software is furnished to do so"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications "
                   "and to alter it and redistribute it freely subject to the following restrictions"],
    "zlib-notice": [UNDER + "zlib license"],
    "boost": ["boost software license version 1.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain", UNDER + "unlicense"],
    "cc0": ["cc0 1.0 universal", UNDER + "cc0(?: 1.0|-1.0)?", "creativecommons.org publicdomain zero 1.0"],
    "wtfpl": ["do what the fuck you want to public license"],
    "mpl2-notice": ["subject to the terms of the mozilla public license v 2.0",
                    UNDER + "mozilla public license(?: mpl)?(?: version| v)? 2.0", "\nmozilla public license version 2.0\n"],
    "mpl1.1-notice": ["subject to the mozilla public license version 1.1", UNDER + "mozilla public license version 1.1",
                      "\nmozilla public license\nversion 1.1\n"],
    "epl2-notice": ["eclipse public license(?: version | v ?| )2.0"],
    "epl1-notice": ["eclipse public license(?: version | v ?| )1.0"],
    "artistic2": ["artistic license(?: version)? 2.0"],
    "spdx-identifier": [r"spdx-license-identifier \S++"],
    "reserved": ["all rights reserved"],
}

#: GNU licences: identifier, sentence that allows later versions, licence, abbreviation, name and version.
GNU = [("gpl1", "gpl1-redistribute", "GPL-1.0", "gpl", "general", "1"),
       ("gpl2", "gpl2-redistribute", "GPL-2.0", "gpl", "general", "2"),
       ("gpl3", "gpl-redistribute", "GPL-3.0", "gpl", "general", "3"),
       ("lgpl2", "lgpl2-redistribute", "LGPL-2.0", "lgpl", "(?:lesser|library) general", "2"),
       ("lgpl2.1", "lgpl2.1-redistribute", "LGPL-2.1", "lgpl", "(?:lesser|library) general", "2.1"),
       ("lgpl3", "lgpl3-redistribute", "LGPL-3.0", "lgpl", "lesser general", "3"),
       ("agpl3", "agpl3-redistribute", "AGPL-3.0", "agpl", "affero general", "3")]
for _key, _later, _, _short, _kind, _version in GNU:
    _name, _number = f"(?:gnu )?{_kind} public license", f"{_version}(?:.0)?"
    _forms = [f"{UNDER}{_name}(?: {_short})?(?: version | v ?){_number}", f"{UNDER}(?:gnu )?{_short}(?: version | v ?|v|-| ){_number}",
              f"{UNDER}version {_number} of the {_name}", f"{GNU_TERMS}{_name} version {_number}{GNU_PUBLISHED}",
              f"{GNU_TERMS}version {_number} of the {_name}{GNU_PUBLISHED}",
              f"{GNU_TERMS}{_name}{GNU_PUBLISHED}(?: either)? version {_number} of the license"]
    SENTENCES[f"{_key}-notice"] = _forms
    SENTENCES[_later] = [form + r"(?:\+| (?:or|and)(?: at your option)?(?: any)? (?:later|newer)(?: version)?)" for form in _forms]
    SENTENCES[f"{_key}-text"] = [f"gnu {_kind} public license version {_version} (?:[0-9]+ )?(?:february|june|november) "
                                 "(?:1989|1991|1999|2007)"]

#: Short names by which notices of few words call a licence.
SHORT_NAMES = {
    "mit-notice": "mit", "isc-notice": "isc", "zlib-notice": "zlib", "apache-notice": "apache(?: license)?(?: version | v ?| |-)2.0",
    "bsd3-notice": "(?:bsd-3-clause|bsd 3-clause|3-clause bsd)", "bsd2-notice": "(?:bsd-2-clause|bsd 2-clause|2-clause bsd)",
    "mpl2-notice": "(?:mozilla public license|mpl)(?: version | v ?| |-)2.0",
    **{f"{key}-notice": f"(?:gnu )?{short}(?:v|-| v?){version}(?:.0)?(?:-only)?" for key, _, _, short, _, version in GNU}}
for _key, _short in SHORT_NAMES.items():
    SENTENCES[_key] = [*SENTENCES[_key], f"{UNDER}{_short}(?: license)?", f"is {_short} licensed",
                       f"\nlicense {_short}(?: license)?\n"]

#: Creative Commons licences by their short names, with the full ones.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution-sharealike", "by-nc": "attribution-noncommercial",
    "by-nd": "attribution-noderiv(?:ative)?s", "by-nc-sa": "attribution-noncommercial-sharealike",
    "by-nc-nd": "attribution-noncommercial-noderiv(?:ative)?s"}
CC_VERSIONS = {"4.0": "", "3.0": "-3.0", "2.5": "-2.5", "2.0": "-2.0"}
for _short, _name in CREATIVE_COMMONS.items():
    for _version, _suffix in CC_VERSIONS.items():
        SENTENCES[f"cc-{_short}{_suffix}-notice"] = [
            f"{UNDER}(?:cc(?: |-){_short}|creative commons {_name})(?: |-){_version}(?: (?:international|unported|generic))?(?: license)?",
            f"creativecommons.org licenses {_short} {_version}"]

#: Licences by the runs of sentences that stand for them; longer runs come first.
RULES = [
    ("BSD-4-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd3-notice", "bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-permit", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("MIT", ["mit-title", "mit-grant", "mit-keep"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-title"]),
    ("MIT-0", ["mit0-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Zlib", ["zlib-notice"]),
    ("Apache-2.0", ["apache-notice", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-text"]),
    # A full text ends with a sample notice, which says nothing about later versions of the licence.
    *((f"{name}-only", [f"{key}-text", later]) for key, later, name, *_ in GNU),
    *((f"{name}-only", [f"{key}-text"]) for key, _, name, *_ in GNU),
    *((f"{name}-or-later", [later]) for _, later, name, *_ in reversed(GNU)),
    *((f"{name}-only", [f"{key}-notice"]) for key, _, name, *_ in reversed(GNU)),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-1.1", ["mpl1.1-notice"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("BSL-1.0", ["boost"]),
    ("Artistic-2.0", ["artistic2"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("WTFPL", ["wtfpl"]),
    *((f"CC-{short.upper()}-{version}", [f"cc-{short}{suffix}-notice"])
      for short in reversed(CREATIVE_COMMONS) for version, suffix in CC_VERSIONS.items()),
    ("All-Rights-Reserved", ["reserved"]),
]
#: Licences by their SPDX identifiers in lower case, older identifiers included.
IDENTIFIERS = ({name.lower(): name for name, _ in RULES} | {name.lower(): f"{name}-only" for _, _, name, *_ in GNU}
               | {f"{name.lower()}+": f"{name}-or-later" for _, _, name, *_ in GNU})
#: An SPDX line with its expression.
SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
SPDX_LINE = rf"(?i)SPDX-License-Identifier:\s*({SPDX_ID}(?:\s+(?:AND|OR|WITH)\s+{SPDX_ID})*)"


def normalised(text: Column) -> Column:
    """The words of ``text`` in lower case, with a line break where a line or sentence ends and other gaps as spaces."""
    cut = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[.!?:;]+(?=\s|$)", "\n")
    plain = F.regexp_replace(cut, r"(?:[^\p{L}\p{N}.\n+-]|(?<![0-9])\+|[.-](?![\p{L}\p{N}])|(?<![\p{L}\p{N}])[.-])+", " ")
    return F.concat(F.lit("\n"), F.replace(plain, F.lit("licence"), F.lit("license")), F.lit("\n"))


def _gaps(form: str) -> str:
    return form.replace(".", r"\.").replace(" ", r"(?:\s++)")


def _pattern(form: str) -> str:
    """``form`` as a regular expression over normalised words."""
    start, end = form.startswith("\n"), form.endswith("\n")
    body = _gaps(form.strip("\n"))
    return (r"(?<=\n ?)" if start else "") + body + (r"(?= ?\n)" if end else r"(?=\s)")


def spdx_licenses(text: Column) -> Column:
    """The licences that SPDX lines name, in reading order; one that is not known here stays as written."""
    stated = F.array_join(F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1)), " ")
    ids = F.split(F.regexp_replace(stated, r"(?i)\s+WITH\s+\S+", ""), r"[\s()]+")
    names = F.create_map(*(F.lit(x) for pair in IDENTIFIERS.items() for x in pair))
    return F.transform(F.filter(ids, lambda x: ~F.lower(x).isin("", "and", "or")),
                       lambda x: F.coalesce(F.try_element_at(names, F.lower(x)), x))


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``licenses`` and ``license_sentences`` to every row.

    ``license_sentences`` lists the identifiers of the known sentences in
    reading order, repeats included; unknown sentences between them are passed
    over.  ``licenses`` lists each licence once, in the order of the rules, and then
    those that only SPDX lines name; both are empty for a text without known sentences and for null.  Columns of these
    names that the rows bring along are replaced.
    """
    # Longer forms come first, as shorter ones may be their beginnings.
    forms = sorted(((form, name) for name, known in SENTENCES.items() for form in known), key=lambda x: -len(x[0]))
    # Forms are tried only where their first words are, which few places in a text have.
    groups = {}
    for form, _ in forms:
        groups.setdefault(UNDER_HEAD if form.startswith(UNDER_HEAD) else form.partition(" ")[0] if form[0].isalnum() else "",
                          []).append(_pattern(form))
    anywhere = r"\s(?:" + "|".join(f"(?={_gaps(head)}){DENIED if head == UNDER_HEAD else ''}(?:{'|'.join(group)})"
                                   for head, group in groups.items()) + ")"

    def name_of(found: Column) -> Column:
        return F.coalesce(*(F.when(F.concat(F.lit("\n"), F.ltrim(found), F.lit("\n")).rlike(rf"^\n+{_pattern(form)}\n$"), F.lit(name))
                            for form, name in forms))

    found = F.regexp_extract_all(normalised(F.col(text_col)), F.lit(anywhere), F.lit(0))
    docs = docs.withColumn("license_sentences", F.transform(found, name_of))
    left = F.concat(F.lit(" "), F.array_join(F.transform("license_sentences", lambda s: F.concat(s, F.lit("  "))), ""))
    kind = "struct<left:string,hits:array<string>>"
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(" " + "  ".join(run) + " ").alias("run"))
                      for name, run in RULES))

    def step(done: Column, rule: Column) -> Column:
        hits = F.when(F.contains(done["left"], rule["run"]), F.concat(done["hits"], F.array(rule["name"])))
        return F.struct(F.replace(done["left"], rule["run"], F.lit("|")).alias("left"),
                        F.coalesce(hits, done["hits"]).alias("hits")).cast(kind)

    none = F.array().cast("array<string>")
    hits = F.aggregate(rules, F.struct(left.alias("left"), none.alias("hits")).cast(kind), step, lambda done: done["hits"])
    stated = F.when(F.array_contains("license_sentences", "spdx-identifier"), spdx_licenses(F.col(text_col))).otherwise(none)
    return docs.withColumn("licenses", F.when(F.size("license_sentences") > 0, F.array_distinct(F.concat(hits, stated)))
                           .otherwise(none))
