"""Wordings of license notices, by SPDX id where the license has one.

What stands in brackets tells a license from similar ones, and every notice must
have it word for word.  A name without a version is a family of its own, such as
``GPL``; it is what a text says that leaves the version open.
"""

from __future__ import annotations


def _short(*names: str) -> list[str]:
    """The usual short forms for every name of a license."""
    forms = ("Released [under] the [{}].", "Licensed [under] [{}].", "[under] the terms [of the {}]", "[under] the terms [of {}]")
    return [form.format(name) for name in names for form in forms]


def _tags(*ids: str) -> list[str]:
    return [form.format(i) for i in ids for form in ("[SPDX-License-Identifier: {}]", "[License: {}]")]


def _gnu(kind: str, short: str, version: str) -> tuple[str, ...]:
    """A GNU license of one version: its header, names and tags."""
    name, full = f"GNU {kind}General Public License", version if "." in version else version + ".0"
    versions = dict.fromkeys((f"version {version}", f"version {full}", f"v{version}", f"v{full}", version, full))
    shorts = dict.fromkeys((f"{short}v{version}", f"{short}v{full}", f"{short}-{version}", f"{short}-{full}", f"{short} v{version}", f"{short} {version}", f"{short} {full}", f"{short} version {version}"))
    return (
        f"This work is licensed [under] the [{name}, version {version}].",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [{name}] as "
        f"published by the Free Software Foundation, either [version {version}] of the License, or (at your option) any later version.",
        *_short(*(f"{name} {v}" for v in versions), *shorts),
        f"[under] the terms of [version {version} of the {name}]",
        *_tags(f"{short}-{full}", f"{short}-{full}-only", f"{short}-{full}-or-later", f"{short}-{full}+"),
    )


def _creative_commons(code: str, words: str, version: str) -> tuple[str, ...]:
    name = f"Creative Commons {words}"
    return (
        f"Licensed [under] [CC {code} {version}].",
        f"This work is licensed under a [{name} {version}] International License.",
        *_short(f"CC-{code}-{version}", f"CC-{code} {version}", f"{name} {version}", f"{name} License {version}"),
        *_tags(f"CC-{code}-{version}"),
    )


_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released [under] the [MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
        *_short("MIT License", "MIT"),
        *_tags("MIT"),
    ),
    "Apache-2.0": (
        "Licensed [under] the [Apache License, Version 2.0].",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        *_short("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache-2.0", "Apache 2"),
        *_tags("Apache-2.0"),
    ),
    "Apache": (*_short("Apache License", "Apache Software License"),),
    **{f"{short}-{v if '.' in v else v + '.0'}": _gnu(kind, short, v) for kind, short, v in (
        ("", "GPL", "2"), ("", "GPL", "3"), ("Lesser ", "LGPL", "2.1"), ("Lesser ", "LGPL", "3"), ("Affero ", "AGPL", "3"),
    )},
    "LGPL-2.0": _gnu("Library ", "LGPL", "2"),
    "GPL": (*_short("GNU General Public License", "GNU GPL", "GPL"),),
    "LGPL": (*_short("GNU Lesser General Public License", "GNU LGPL", "LGPL"),),
    "AGPL": (*_short("GNU Affero General Public License", "GNU AGPL", "AGPL"),),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the [GNU Free Documentation License]",
        *_short("GNU Free Documentation License", "GFDL"),
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        *_short("BSD License", "BSD-style license", "BSD"),
    ),
    "BSD-2-Clause": (
        *_short("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License", "FreeBSD License"),
        *_tags("BSD-2-Clause"),
    ),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
        *_short("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License", "Modified BSD License"),
        *_tags("BSD-3-Clause"),
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, [provided that the above copyright notice] and this permission notice appear in all copies",
        *_short("ISC License", "ISC"),
        *_tags("ISC"),
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is [hereby granted the software is provided]",
        *_short("Zero-Clause BSD License", "BSD Zero Clause License", "0BSD"),
        *_tags("0BSD"),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        *_short("Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0", "MPLv2"),
        *_tags("MPL-2.0"),
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the [Mozilla Public License Version 1.1] (the License); you may not use "
        "this file except in compliance with the License",
        *_short("Mozilla Public License 1.1", "Mozilla Public License, version 1.1", "MPL 1.1", "MPL-1.1"),
        *_tags("MPL-1.1"),
    ),
    "MPL": (*_short("Mozilla Public License", "MPL"),),
    **{f"EPL-{v}": (
        f"This program and the accompanying materials are made available under the terms of the [Eclipse Public License {w}] which is available at",
        *_short(f"Eclipse Public License {v}", f"Eclipse Public License v{v}", f"Eclipse Public License v. {v}", f"Eclipse Public License, version {v}", f"EPL {v}", f"EPL-{v}"),
        *_tags(f"EPL-{v}"),
    ) for v, w in (("1.0", "v1.0"), ("2.0", "2.0"))},
    "EPL": (*_short("Eclipse Public License", "EPL"),),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person [or organization] obtaining a copy of the software and "
        "accompanying documentation covered by this license",
        "Distributed [under] the [Boost Software License, Version 1.0].",
        *_short("Boost Software License 1.0", "Boost Software License", "BSL-1.0"),
        *_tags("BSL-1.0"),
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
        *_short("zlib License", "zlib/libpng License"),
        *_tags("Zlib"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
        *_short("Unlicense"),
        *_tags("Unlicense"),
    ),
    "WTFPL": (*_short("WTFPL", "Do What The Fuck You Want To Public License"), *_tags("WTFPL")),
    "Artistic-2.0": (*_short("Artistic License 2.0", "Artistic License, version 2.0", "Artistic-2.0"), *_tags("Artistic-2.0")),
    "OFL-1.1": (
        "This Font Software is licensed under the [SIL Open Font License], Version 1.1",
        *_short("SIL Open Font License", "Open Font License", "OFL", "OFL-1.1"),
        *_tags("OFL-1.1"),
    ),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        *_short("CC0", "CC0 1.0", "CC0-1.0", "Creative Commons Zero", "Creative Commons CC0", "CC0 1.0 Universal"),
        *_tags("CC0-1.0"),
    ),
    **{f"CC-{code}-{v}": _creative_commons(code, words, v) for code, words in _CREATIVE_COMMONS.items() for v in ("4.0", "3.0", "2.0")},
    **{f"CC-{code}": (*_short(f"CC {code}", f"CC-{code}", f"Creative Commons {words}"),) for code, words in _CREATIVE_COMMONS.items()},
    "All-rights-reserved": ("[All rights reserved].",),
}
