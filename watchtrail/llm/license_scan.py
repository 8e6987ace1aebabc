"""Licences named in texts, by recognising the sentences that licences consist of.

A text is cut into sentences, which are normalised to lower-case words.  A
sentence that licences use has an identifier.  The identifiers, in the order of
the text, are then matched with ordered rules: a rule is a sequence of
identifiers and the licence it means.  The first rule that fits at a place
counts, and its sentences are used up; a sentence that no rule uses is passed by.

Names that vary within a sentence, such as the copyright holder's, are replaced
first.  Short notices ("Licensed under either of MIT or GPLv2 at your option.") and SPDX
lines are known by the names of licences; each gives one identifier for each name.

Sentences may be wrapped over lines and carry comment marks.  A line may also be
a sentence of its own, without a full stop around it.

Defined results: a text without a known sentence, an empty one and null have no
licence and empty lists.  A licence that occurs again is listed once.  Repeated rows
have the same licences.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "boost-grant": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this
        license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
        third-parties to whom the Software is furnished to do so, all subject to the following:""",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "gpl-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "cc0-dedication": "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
    "epl-1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl-2-long": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
}
# Rules in order: the longer ones of a family come first.
RULES = [
    (("mit-grant", "mit-notice", "as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-grant",), "MIT"),
    (("boost-grant",), "BSL-1.0"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-author"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("bsd-grant", "bsd-source"), "BSD-1-Clause"),
    (("apache-2",), "Apache-2.0"),
    (("apache-2-short",), "Apache-2.0"),
    (("mit-short",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("gpl-or-later", "gpl-warranty"), "GPL-3.0-or-later"),
    (("gpl-or-later",), "GPL-3.0-or-later"),
    (("gpl-2-or-later", "gpl-warranty"), "GPL-2.0-or-later"),
    (("gpl-2-or-later",), "GPL-2.0-or-later"),
    (("gpl-3-short",), "GPL-3.0-only"),
    (("mpl-2",), "MPL-2.0"),
    (("cc-by-nc-4",), "CC-BY-NC-4.0"),
    (("cc-by-sa-4",), "CC-BY-SA-4.0"),
    (("cc-by-4",), "CC-BY-4.0"),
    (("public-domain",), "Unlicense"),
    (("zlib-grant",), "Zlib"),
    (("cc0-waiver",), "CC0-1.0"),
    (("cc0-dedication",), "CC0-1.0"),
    (("epl-1",), "EPL-1.0"),
    (("epl-2",), "EPL-2.0"),
    (("epl-2-long",), "EPL-2.0"),
]
# Names by which short notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for code, title in CREATIVE_COMMONS.items():
    for version, area in (("3.0", "Unported"), ("4.0", "International")):
        long = f"Creative Commons {title} {version}"
        NAMES[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"CC {code} {version} License", long, f"{long} License", f"{long} {area}", f"{long} {area} License"]
GNU = {"GPL": ("General", "2.0", "3.0"), "LGPL": ("Lesser General", "2.1", "3.0"), "AGPL": ("Affero General", "3.0")}
for code, (title, *versions) in GNU.items():
    for version in versions:
        full, short = f"GNU {title} Public License", version.removesuffix(".0")
        only = [f"{name}{v}" for v in dict.fromkeys((version, short)) for name in (f"{full} ", f"{full} v", f"{full} version ", f"{code} ", f"{code}v", f"GNU {code} ", f"GNU {code}v")]
        NAMES[f"{code}-{version}-only"] = [*only, f"{code}-{version}-only"]
        NAMES[f"{code}-{version}-or-later"] = [name + end for name in only for end in (" or later", " or any later version", " or (at your option) any later version")]
        free = "This program is free software; you can redistribute it and/or modify it under the terms of the"
        later = f"{free} {full} as published by the Free Software Foundation; either version {{}} of the License, or (at your option) any later version."
        alone = f"{free} {full}, version {{}}, as published by the Free Software Foundation."
        for v in dict.fromkeys((version, short)):
            for kind, text in (("or-later", later), ("only", alone)):
                if code != "GPL" or kind == "only":
                    SENTENCES[f"{code.lower()}-{v}-{kind}"] = text.format(v)
                    RULES += [((f"{code.lower()}-{v}-{kind}", "gpl-warranty"), f"{code}-{version}-{kind}"), ((f"{code.lower()}-{v}-{kind}",), f"{code}-{version}-{kind}")]
RULES += [((f"notice-{licence}",), licence) for licence in NAMES]
# Every known sentence has one of these, so other sentences need no further look.
SIGNS = re.compile(r"licen[sc]|permission|redistribut|warrant|public\s+domain|neighboring|under\s+(?:the\s+)?(?:MIT|CC|BSD|Apache|MPL|EPL|GNU|[AL]?GPL)", re.IGNORECASE)
# No sentence ends before these words: "Example Inc. nor", "free software: you can".  The number of a clause starts one.
SENTENCE_END = re.compile(r"(?<=[.:!?])(?<!License-Identifier:)\s+(?!\W*(?:nor|and|or|has|have|you)\b)(?=\D|\d+[.)]\s)")
WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
# Parts that vary, with the words that stand for them in the sentences above.
VARYING = [
    (re.compile(r"^neither the names? of .{1,200}? nor the names of (?:its|his|her|their|any|the) contributors"), "neither the name of the copyright holder nor the names of its contributors"),
    (re.compile(r"^.{1,100}? is free software you can"), "this program is free software you can"),
    (re.compile(r"^to the extent possible under law .{1,200}? (?:has|have) waived (all copyright and related or neighboring rights to) .{1,200}"), r"to the extent possible under law the author has waived \1 this work"),
    (re.compile(r"^to the extent possible under law .{1,200}? (?:has|have) dedicated"), "to the extent possible under law the author has dedicated"),
]
NOTICE = re.compile(
    r"^spdx license identifier (.+)$|^(?:.{1,100}? (?:is|are) )?(?:(?:dual )?licen[sc]ed|released|distributed|published|(?:made )?available) under (?:the )?(?:terms of (?:the )?)?(?:an? )?(.+)$"
)


def normalised(text: str) -> str:
    """A text as lower-case words and version numbers; comment marks and quotes vanish."""
    return " ".join(WORDS.findall(text.lower()))


KNOWN = {normalised(text): name for name, text in SENTENCES.items()}
NAMED = {normalised(name): f"notice-{licence}" for licence, names in NAMES.items() for name in (licence, *names)}
NEXT_NAME = re.compile(rf"(?:(?:licen[sc]es?|and|or|either|both|of|the|an?) )*({'|'.join(map(re.escape, sorted(NAMED, key=len, reverse=True)))})(?: |$)")
# What may follow the last name of a notice.
AFTER_NAMES = re.compile(r"(?:licen[sc]es? ?)?(?:at your option ?)?(?:(?:see|please|as|in|which|for|unless|with)\b.*)?")
# Holders' names may make a sentence longer.
LONGEST = max(len(text.split()) for text in KNOWN) + 30


def named(notice: str) -> list[str]:
    """Identifiers of the licences that a notice lists, if it names nothing else."""
    found, at = [], 0
    while name := NEXT_NAME.match(notice, at):
        found.append(NAMED[name[1]])
        at = name.end()
    return list(dict.fromkeys(found)) if AFTER_NAMES.fullmatch(notice, at) else []


def identified(sentence: str) -> list[str]:
    """The identifier of a normalised sentence, if it is known, or those of the licences it names."""
    if sentence in KNOWN:
        return [KNOWN[sentence]]
    for pattern, usual in VARYING:
        if pattern.match(sentence):
            known = KNOWN.get(pattern.sub(usual, sentence))
            return [known] if known else []
    notice = NOTICE.match(sentence)
    return named(notice[1] or notice[2]) if notice else []


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known sentences of a text, in order."""
    found: list[str] = []
    if not text or not SIGNS.search(text):
        return found
    for sentence in SENTENCE_END.split(text):
        if not SIGNS.search(sentence):
            continue
        # Any run of lines may be the known sentence, since lines above it may lack a full stop.
        lines, at = [line for line in map(normalised, sentence.split("\n")) if line], 0
        while at < len(lines):
            run = ""
            for end in range(at, len(lines)):
                run = f"{run} {lines[end]}".lstrip()
                known = identified(run)
                if known:
                    found += known
                    at = end
                    break
                if run.count(" ") >= LONGEST:
                    break
            at += 1
    return found


def matched(identifiers: list[str]) -> list[str]:
    """Licences that the ordered rules find in a sequence of identifiers."""
    licences, at = [], 0
    while at < len(identifiers):
        for sequence, licence in RULES:
            if tuple(identifiers[at : at + len(sequence)]) == sequence:
                licences.append(licence)
                at += len(sequence)
                break
        else:
            at += 1
    return list(dict.fromkeys(licences))


@F.arrow_udf(StructType([StructField("sentences", ArrayType(StringType())), StructField("licences", ArrayType(StringType()))]))
def licences_in(texts: pa.Array) -> pa.Array:
    """``sentences``, the identifiers found in a text, and the ``licences`` they mean."""
    kind = pa.struct([("sentences", pa.list_(pa.string())), ("licences", pa.list_(pa.string()))])
    found = [sentence_ids(text.as_py()) for text in texts]
    return pa.array([{"sentences": ids, "licences": matched(ids)} for ids in found], kind)
