"""Built-in templates for the licence scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence label and its template text. Key phrases, in square brackets, must match word for word."""

    label: str
    wording: str


# Phrases that are reported regardless of context.
BASE_TEMPLATES = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)

# Standard notices and common names of widely used licences. Labels are based on SPDX identifiers.
NOTICE_TEMPLATES = (
    Template("mit", "released under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template("apache-2.0", "licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "licensed under the [Apache License 2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "epl-2.0",
        "made available under the terms of the [Eclipse Public License] [2.0]",
    ),
    Template(
        "bsl-1.0", "Distributed under the [Boost Software License], Version [1.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
)

# The GNU licences with their versions, and the Creative Commons licences with their conditions.
GNU_LICENCES = (
    ("gpl", "General Public License", ("2.0", "3.0")),
    ("lgpl", "Lesser General Public License", ("2.1", "3.0")),
    ("agpl", "Affero General Public License", ("3.0",)),
)
CC_LICENCES = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_CONDITIONS = {
    "by": "Attribution",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_gnu_templates(code: str, name: str, version: str) -> tuple[Template, ...]:
    label = f"{code}-{version}"
    short_version = version.removesuffix(".0")
    return (
        Template(label, f"licensed under the [GNU {name}], [version {short_version}]"),
        Template(
            label,
            f"[GNU {name}] as published by the Free Software Foundation, either [version {short_version}]",
        ),
    )


def _build_cc_templates(code: str, version: str) -> tuple[Template, ...]:
    label = f"cc-{code}-{version}"
    conditions = " ".join(CC_CONDITIONS[part] for part in code.split("-"))
    return (
        Template(label, f"licensed under [CC {code} {version}]"),
        Template(
            label, f"licensed under a [Creative Commons {conditions} {version}] License"
        ),
    )


TEMPLATES = (
    *NOTICE_TEMPLATES,
    *(
        template
        for code, name, versions in GNU_LICENCES
        for version in versions
        for template in _build_gnu_templates(code, name, version)
    ),
    *(
        template
        for code in CC_LICENCES
        for version in CC_VERSIONS
        for template in _build_cc_templates(code, version)
    ),
)
