"""Phrase and notice templates used by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text to match and the `label` to report for it.

    `tolerance` is the maximum word edit distance as a fraction of the template's length. Notices
    for different licenses can differ by a single word, so a match must contain all `keywords`.
    """

    label: str
    text: str
    keywords: tuple[str, ...] = ()
    tolerance: float = 0.2


# Short phrases that require an exact match.
PHRASES = (
    Template("cc-by", "cc by", tolerance=0),
    Template("gpl", "general public license", tolerance=0),
    Template("reserved", "all rights reserved", tolerance=0),
)

# Common one-line declarations of public licenses, and the opening text of their standard notices.
NOTICES = (
    Template("agpl-3.0", "GNU Affero General Public License", ("affero",)),
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache", "2")
    ),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("apache", "2")),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "cc-by-4.0", "Creative Commons Attribution 4.0 International", tolerance=0
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0-1.0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2", tolerance=0),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
        tolerance=0,
    ),
    Template("gpl-3.0", "GNU General Public License, version 3", tolerance=0),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
        tolerance=0,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License", ("lesser",)),
    Template("mit", "Released under the MIT License", ("mit",)),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla", "2"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered",),
    ),
)
