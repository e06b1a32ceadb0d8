"""Default templates for licence scanning, in their publishers' standard wording."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a licence. If ``exact`` is set, it must match word for word."""

    label: str
    text: str
    exact: bool = False


# The three phrases that are counted separately in a licence report.
BASE_PHRASES = (
    Template("mit", "under the MIT license", exact=True),
    Template("apache-2", "Apache License, Version 2", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
)

# Other short licence names and rights statements.
PHRASES = (
    Template("gpl-2", "GNU General Public License, version 2", exact=True),
    Template("gpl-3", "GNU General Public License, version 3", exact=True),
    Template("lgpl", "GNU Lesser General Public License", exact=True),
    Template("agpl", "GNU Affero General Public License", exact=True),
    Template("mpl-2", "Mozilla Public License, version 2", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", exact=True),
    Template("cc0", "CC0 1.0 Universal", exact=True),
    Template("all-rights-reserved", "All rights reserved", exact=True),
)

# Grant clauses of common notices. These are fuzzy-matched to tolerate some rewording.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    *(
        Template(
            label,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} Public License as published by the Free Software Foundation, either "
            f"version {version} of the License, or (at your option) any later version",
        )
        for label, name, version in [
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl", "Lesser General", "2.1"),
            ("lgpl", "Lesser General", "3"),
            ("agpl", "Affero General", "3"),
        ]
    ),
)

TEMPLATES = (*BASE_PHRASES, *PHRASES, *NOTICES)
