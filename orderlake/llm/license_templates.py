"""Text templates for detecting common licenses."""

# Maps each license (by SPDX identifier where available) to its common short notices and
# distinctive excerpts of its standard text.
TEMPLATES = {
    "MIT": [
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "BSD 2-Clause",
        "BSD 3-Clause",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ],
    "ISC": [
        "the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
        """GNU General Public License as published by the Free Software Foundation; either version
        2 of the License""",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
        """GNU General Public License as published by the Free Software Foundation, either version
        3 of the License""",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
    ],
    "AGPL-3.0": [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "MPL-2.0": [
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "CC0-1.0": ["CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "creativecommons.org/licenses/by/4.0",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "creativecommons.org/licenses/by-sa/4.0",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "creativecommons.org/licenses/by-nc/4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}
