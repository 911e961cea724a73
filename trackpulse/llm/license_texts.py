"""Default templates for the license scan."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies the license ``label``. Phrases must match exactly; other templates allow fuzzy matches."""

    label: str
    text: str
    is_phrase: bool = False


# License names.
PHRASES = (
    LicenseTemplate("mit", "MIT License", is_phrase=True),
    LicenseTemplate("apache", "Apache License", is_phrase=True),
    LicenseTemplate("gpl", "General Public License", is_phrase=True),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation"
)

# The opening words of each license's standard notice, plus common one-line license statements.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("gpl", _GNU_NOTICE.format("General Public License")),
    LicenseTemplate("gpl", "licensed under the GNU General Public License"),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("Lesser General Public License")),
    LicenseTemplate("lgpl", "licensed under the GNU Lesser General Public License"),
    LicenseTemplate("agpl", _GNU_NOTICE.format("Affero General Public License")),
    LicenseTemplate("agpl", "licensed under the GNU Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0 International"),
    LicenseTemplate("cc-by-sa", "CC BY-SA 4.0"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International"
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International"
    ),
    LicenseTemplate("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    LicenseTemplate(
        "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND 4.0"),
    LicenseTemplate(
        "cc-by-nd", "Creative Commons Attribution-NoDerivatives 4.0 International"
    ),
    LicenseTemplate("cc-by-nc-nd", "CC BY-NC-ND 4.0"),
    LicenseTemplate(
        "cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
)
