"""Standard license notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template.

    ``phrases`` is a ``;``-separated list of required phrases that distinguish the notice from
    similar templates.
    """

    label: str
    text: str
    phrases: str = ""


_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it "
    "under the terms of the "
    "{} as published by the Free Software Foundation, either version {} of the License"
)
_GPL, _LGPL, _AGPL = (
    f"GNU {kind}General Public License" for kind in ("", "Lesser ", "Affero ")
)

# Common short forms and the opening words of the official license notices.
TEMPLATES = (
    Template("agpl", _AGPL),
    Template("agpl", _GNU_NOTICE.format(_AGPL, 3), "Affero General"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0",
        "Apache License, Version 2",
    ),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0", "Apache-2"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0", "LICENSE-2"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template(
        "cc-by", "Creative Commons Attribution 4.0 International", "Attribution 4"
    ),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2", f"under the {_GPL}, version 2", "version 2"),
    Template("gpl-2", _GNU_NOTICE.format(_GPL, 2), "GNU General; version 2"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0", "GPL-2"),
    Template("gpl-3", f"under the {_GPL}, version 3", "version 3"),
    Template("gpl-3", _GNU_NOTICE.format(_GPL, 3), "GNU General; version 3"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0", "GPL-3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("lgpl", _LGPL),
    Template("lgpl", _GNU_NOTICE.format(_LGPL, 3), "Lesser General"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Phrases that match wherever their words appear consecutively.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
