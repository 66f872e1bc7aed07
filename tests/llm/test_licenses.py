import textwrap

from hopwatch.llm.licenses import RULES, SENTENCES, scan_licenses

MIT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


GPL = """    This program is free software{0} you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation{1} either version {2} of the License, or
    (at your option) any later version.
"""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

  1. Redistributions of source code must retain the above copyright notice,
     this list of conditions and the following disclaimer.
  2. Redistributions in binary form must reproduce the above copyright notice,
     this list of conditions and the following disclaimer in the documentation
     and/or other materials provided with the distribution.
"""

ENDORSE = """  3. Neither the name of the University of Somewhere nor the names of its
     contributors may be used to endorse or promote products derived from this
     software without specific prior written permission.
"""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""


def found(documents, texts):
    return [r["licenses"] for r in scan_licenses(documents(texts)).orderBy("doc_id").collect()]


def test_full_text_notices_and_order(documents):
    texts = [MIT, "Text.\nReleased under the MIT License.\nMore text. All rights reserved.", None, "",
             "no licence named MIT here", "odd $$$\nThis work is licensed under the GNU General\nPublic License, version 3.",
             "Licensed under CC BY-NC 4.0. " * 3]
    assert found(documents, texts) == [["MIT"], ["MIT", "All-Rights-Reserved"], [], [], [], ["GPL-3.0-only"],
                                       ["CC-BY-NC-4.0"]]


def test_original_wordings_in_any_layout(documents):
    texts = [GPL.format(":", ",", 3), GPL.format(";", ";", 2), BSD, BSD + ENDORSE, APACHE, MIT]
    wanted = [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["Apache-2.0"], ["MIT"]]
    for mark in ("", " * ", "# ", "-- ", "\t// "):
        assert found(documents, ["".join(mark + x for x in t.splitlines(True)) for t in texts]) == wanted
    narrow = [textwrap.fill(" ".join(t.split()), 30) for t in texts]
    assert found(documents, narrow) == wanted
    assert found(documents, [t.replace("\n", "\r\n") for t in texts]) == wanted


def test_common_licenses_and_identifier_lines(documents):
    lesser = GPL.replace("GNU General", "GNU Lesser General").replace("program", "library")
    cases = {
        lesser.format(";", ";", "2.1"): ["LGPL-2.1-or-later"],
        GPL.replace("GNU General", "GNU Affero General").format(":", ",", 3): ["AGPL-3.0-or-later"],
        "It is released under the GPLv2.": ["GPL-2.0-only"],
        "Licensed under the GNU General Public License v3 or later": ["GPL-3.0-or-later"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n" + GPL.format(":", ",", 3): ["GPL-3.0-only"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": ["MPL-2.0"],
        "made available under the terms of the Eclipse Public License v2.0": ["EPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
        "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "under https://creativecommons.org/licenses/by-nc-sa/3.0/ only": ["CC-BY-NC-SA-3.0"],
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR mit */": ["GPL-2.0-or-later", "MIT"],
        "# SPDX-License-Identifier: OFL-1.1\n# and more": ["OFL-1.1"],
    }
    assert found(documents, list(cases)) == list(cases.values())


def test_a_longer_rule_takes_its_sentences(documents):
    parts = [SENTENCES[name][0] for name in ("bsd-permit", "bsd-source", "bsd-binary", "bsd-endorse")]
    assert found(documents, [". ".join(parts), ". ".join(parts[:3]), ". ".join(parts[:2])]) == [
        ["BSD-3-Clause"], ["BSD-2-Clause"], []]


def test_rules_name_known_sentences():
    assert {s for _, run in RULES for s in run} <= set(SENTENCES)


def test_old_columns_are_replaced(documents):
    docs = documents([MIT]).withColumnRenamed("lang", "licenses")
    assert scan_licenses(docs).first()["licenses"] == ["MIT"]
    assert scan_licenses(documents([])).count() == 0


def test_short_notices_and_denials(documents):
    cases = {"License: MIT": ["MIT"], "This project is MIT licensed.": ["MIT"], "Licensed under the Apache License 2.0.": ["Apache-2.0"],
             "Licensed under Apache-2.0": ["Apache-2.0"], "License: GPLv3": ["GPL-3.0-only"], "licence: BSD-3-Clause\nmore": ["BSD-3-Clause"],
             "This is not released under the MIT License.": [], "It isn't licensed under the MIT License": [],
             "The license mitigates risk. We go mit licensed drivers.": []}
    assert found(documents, list(cases)) == list(cases.values())
