"""Templates for the licence names and notices that the scanner detects."""

from __future__ import annotations

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    """Licence text to detect. Its ``key_phrases``, or the full text if none, must match exactly."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the four licence families.
FAMILY_NAMES = (
    LicenceTemplate("gpl", "GNU General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("mit", "MIT License"),
)

# Names of specific licences and the opening text of their standard public notices.
NOTICES = (
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("agpl", "GNU Affero General Public License"),
    LicenceTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenceTemplate("cc-by", "Creative Commons Attribution"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
    *(
        LicenceTemplate(
            f"gpl-{version}.0",
            "is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version "
            f"{version} of the License",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES
