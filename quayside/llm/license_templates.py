"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text and its license label. ``key`` holds required keywords that distinguish it from other licenses."""

    label: str
    text: str
    key: str = ""
    exact: bool = False


# Phrases that identify a license family anywhere in a text.
FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
    LicenseTemplate("reserved", "All rights reserved", exact=True),
)

# Individual license names, short license statements, and the opening words of standard notices.
NOTICE_TEMPLATES = (
    *FAMILY_TEMPLATES,
    LicenseTemplate("agpl", "Affero General Public License", exact=True),
    LicenseTemplate("apache-2.0", "Apache License 2.0", exact=True),
    LicenseTemplate(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", key="Apache 2"
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", exact=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", exact=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", exact=True),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives", exact=True
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", exact=True),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    LicenseTemplate("cc0", "CC0 1.0", exact=True),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        key="GNU",
    ),
    LicenseTemplate(
        "gpl-2.0", "GNU General Public License, version 2", key="General 2"
    ),
    LicenseTemplate(
        "gpl-3.0", "GNU General Public License, version 3", key="General 3"
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "Lesser General Public License", exact=True),
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        key="Mozilla",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
