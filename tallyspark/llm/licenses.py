"""Licence notices in texts, recognised sentence by sentence.

A text is cut into sentences, and each is normalised to lower-case words. Those
that are known licence sentences become identifiers. Licences are rules over
the sequence of identifiers, tried in order: what a rule has matched is used
up, so a short notice is not found again inside a longer licence.

Notices that only name a licence have many wordings, such as "This project is
released under the terms of the ..." or "SPDX-License-Identifier: ...". Of these
the name is looked up, without words that are often left out.

Everything is computed from the row itself with built-in functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Licence sentences by identifier, as their licences word them.
SENTENCES = {
    "apache-2-you": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions"
    ),
    "mit-keep": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ),
    "bsd-endorse-university": (
        "Neither the name of the University nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ),
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-2-line": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-and": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-dedicated": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring"
        " rights to this software to the public domain worldwide"
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and"
        " to alter it and redistribute it freely, subject to the following restrictions"
    ),
}

#: Licences and the identifiers that make them up, the most specific first.
RULES = [
    ("Apache-2.0", ["apache-2-you", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-you"]),
    ("Apache-2.0", ["named:Apache-2.0"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("MIT", ["named:MIT"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-endorse-university"]),
    ("BSD", ["bsd-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    ("MPL-2.0", ["mpl-2-line"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("Zlib", ["zlib-grant"]),
]

#: Names of licences in notices that only name them.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License 2.0"],
    "MIT": ["MIT License", "Expat License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD": ["BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0", "Creative Commons Zero 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "BSL 1.0"],
    "Zlib": ["zlib License"],
}


#: The titles above the texts of whole licences, and the versions' dates where they belong to it.
TITLES = {
    "GPL-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "GPL-2.0": "GNU General Public License, Version 2, June 1991",
    "LGPL-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "AGPL-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "GFDL-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "GFDL-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "Artistic-2.0": "The Artistic License 2.0",
    "Artistic-1.0": 'The "Artistic License"',
}
SENTENCES.update((f"{licence}-title", title) for licence, title in TITLES.items())


def _add_gnu(short: str, family: str, versions: list[str]) -> None:
    """The usual notices of a GNU licence, for any or only one of its versions."""
    terms = f"you can redistribute it and/or modify it under the terms of the GNU {family} Public License"
    published = "as published by the Free Software Foundation"
    any_version = f"{family.replace(' ', '-')}-terms"
    SENTENCES[any_version] = f"{terms} {published}"
    for version in versions:
        name, number = f"{short}-{version}", version.removesuffix(".0")
        later = f"either version {number} of the License, or (at your option) any later version"
        SENTENCES[f"later-than-{number}"] = later
        SENTENCES[f"{name}-later"] = f"{terms} {published}, {later}"
        SENTENCES[f"{name}-only"] = f"{terms} {published}, version {number}"
        SENTENCES[f"{name}-first"] = f"{terms} version {number} {published}"
        # A whole licence ends with an example of its notice, which grants nothing.
        for example in ([f"{name}-later"], [any_version, f"later-than-{number}"]):
            RULES.append((name, [f"{name}-title", *example]))
        RULES.append((f"{name}-or-later", [f"{name}-later"]))
        RULES.append((f"{name}-or-later", [any_version, f"later-than-{number}"]))
        RULES.extend((name, [f"{name}-{form}"]) for form in ("only", "first"))
        names = [f"GNU {family} Public License {number}", f"{short} {number}"]
        NAMES[f"{name}-or-later"] = [f"{n} or later" for n in names]
        NAMES[name] = names
    NAMES.setdefault(short, []).extend([f"GNU {family} Public License", short])


_add_gnu("GPL", "General", ["3.0", "2.0"])
_add_gnu("LGPL", "Lesser General", ["3.0", "2.1"])
_add_gnu("LGPL", "Library General", ["2.0"])
_add_gnu("AGPL", "Affero General", ["3.0"])

RULES.extend((_licence, [f"{_licence}-title"]) for _licence in TITLES)

for _short, _long in {
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY": "Attribution",
}.items():
    for _version in ("4.0", "3.0", "2.5", "2.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", f"Creative Commons {_long} {_version}"]

#: What stands before the name, and what may be left out of it.
_BEFORE_NAME = (
    r"^(?:(?:except|unless) (?:where )?(?:otherwise )?(?:noted|stated|indicated) )?"
    r"(?:(?:it |(?:this|these|the|all|our|content|code|text|documentation|materials?) (?:[^ ]+ ){0,6}?)(?:is|are) )?"
    r"(?:licensed|released|distributed|published|provided|available|made available) under "
    r"(?:the terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the |an? )?|^spdx license identifier |^license "
)
_OPTIONAL = (
    r" (?:which|see) .*$|\b(?:licen[sc]e|version|gnu|international|unported|universal|only|any|at your option)\b"
    r"|v(?=[ 0-9]*[0-9])|(?<=[0-9]) 0\b"
)
#: What stands between licences to choose from, or that all hold.
_CHOICE = r" (?:or(?! later)|and)(?: the)? "
#: The start of a GNU notice, which may be a sentence of its own.
_FREE_SOFTWARE = r"^(?:[^ ]+ ){1,4}is free software (?=you can )"

#: Where a sentence that may run over several lines ends, and where a line does.
_ENDS = r"[.;:!?]+\s+|\n\s*\n", r"\n"
#: Between identifiers: each has a space of its own on either side.
_NEXT = "  "


def _normalised(sentence: str) -> str:
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def _short_name(name: str) -> str:
    return re.sub(" +", " ", re.sub(_OPTIONAL, " ", _normalised(name))).strip()


def _lookup(names: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(x) for pair in names.items() for x in pair)).cast("map<string,string>")


def _identifiers(text: Column, end: str, sentences: dict[str, str], names: dict[str, list[str]]) -> Column:
    """The identifiers of the known sentences of ``text``, in order."""
    known = {_normalised(sentence): i for i, sentence in sentences.items()}
    named = {_short_name(n): f"named:{licence}" for licence, forms in names.items() for n in forms}

    def identifier(s: Column) -> Column:
        name = F.regexp_replace(F.regexp_replace(s, _BEFORE_NAME, ""), _OPTIONAL, " ")
        name = F.trim(F.regexp_replace(name, " +", " "))
        choices = F.transform(F.split(name, _CHOICE), lambda n: _lookup(named)[n])
        any_named = F.coalesce(_lookup(named)[name], F.nullif(F.array_join(choices, _NEXT), F.lit("")))
        return F.when(s.isin(*known), _lookup(known)[s]).when(s.rlike(_BEFORE_NAME), any_named)

    normalised = F.transform(
        F.split(text, end), lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    )
    candidates = F.filter(normalised, lambda s: s.isin(*known) | s.rlike(_BEFORE_NAME) | s.rlike(_FREE_SOFTWARE))
    found = F.transform(candidates, lambda s: identifier(F.regexp_replace(s, _FREE_SOFTWARE, "")))
    return F.filter(found, lambda i: i.isNotNull())


def licenses(
    text: Column,
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
    names: dict[str, list[str]] = NAMES,
) -> Column:
    """The licences that ``text`` names, as an array without repeats.

    Sentences are taken by their stops, over line breaks, and then by lines,
    for notices next to text without a stop. The array is in the order of the
    rules, and empty for null and empty texts.

    ``sentences``, ``rules`` and ``names`` are the catalogue, by default this
    module's. A licence that is only named has the identifier ``named:`` and
    its key in ``names``; those come after all rules that don't list them.
    """
    rules = [*rules, *((licence, [f"named:{licence}"]) for licence in names)]
    both = F.array(F.struct(*(_identifiers(text, end, sentences, names).alias(by) for end, by in zip(_ENDS, ("stop", "line")))))
    # Lines that only say again what the sentences said are left out.
    again = lambda x: F.size(F.array_except(x["line"], x["stop"])) == 0
    found = F.transform(both, lambda x: F.when(again(x), x["stop"]).otherwise(F.concat(x["stop"], F.array(F.lit("|")), x["line"])))[0]
    sequence = F.concat(F.lit(" "), F.array_join(found, _NEXT), F.lit(" "))
    steps = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(f" {_NEXT.join(ids)} ").alias("ids")) for n, ids in rules))
    start = F.struct(F.coalesce(sequence, F.lit("")).alias("left"), F.array().cast("array<string>").alias("names"))
    return F.aggregate(
        steps,
        start,
        lambda so_far, rule: F.when(
            F.contains(so_far["left"], rule["ids"]),
            F.struct(
                F.replace(so_far["left"], rule["ids"], F.lit(" | ")).alias("left"),
                F.array_union(so_far["names"], F.array(rule["name"])).alias("names"),
            ),
        ).otherwise(so_far),
        lambda so_far: so_far["names"],
    )
