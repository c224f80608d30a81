"""Reference text for training the licence classifier and confirming its predictions."""

# Common licence names for each family. The Creative Commons names are generated from their
# licence elements below.
LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "GPL": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MIT": [
        "MIT License",
        "MIT Licence",
        "License: MIT",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": ["Mozilla Public License", "MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"],
}

CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_FAMILIES = {
    "CC-BY": ["BY"],
    "CC-BY-NC": ["BY-NC", "BY-NC-ND", "BY-NC-SA"],
    "CC-BY-ND": ["BY-ND"],
    "CC-BY-SA": ["BY-SA"],
}
LICENCE_NAMES |= {
    family: [f"CC {code}" for code in codes]
    + [
        "Creative Commons "
        + "-".join(CREATIVE_COMMONS_ELEMENTS[part] for part in code.split("-"))
        for code in codes
    ]
    for family, codes in CREATIVE_COMMONS_FAMILIES.items()
}

# Boilerplate sentences that identify a family without naming it.
NOTICES = {
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "This project is provided under the {}",
    "Text is available under the {}; additional terms may apply",
    "Licensed under the {}; you may not use this file except in compliance with the License",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation",
    "You should have received a copy of the {} along with this program",
    "This Source Code Form is subject to the terms of the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
VERSION_SUFFIXES = [
    "",
    "",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
]

# Licences outside the known families, used to train the 'unknown' class.
OTHER_LICENCE_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Common Development and Distribution License",
    "Eclipse Public License",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC License",
    "Open Database License",
    "Open Government Licence",
    "SIL Open Font License",
    "zlib License",
]

# Hard negatives: sentences that share vocabulary with notices but grant no licence.
NEGATIVE_SENTENCES = [
    "A driving license is required to rent a car",
    "She is licensed to practise medicine in the state",
    "The bar lost its liquor license under the new mayor",
    "The licence fee rose by 2.0 percent this year",
    "The prisoner was released under supervision",
    "The album was released under the name of the band",
    "Food was distributed under the bridge",
    "He studied at MIT and later joined Mozilla",
    "The Apache helicopter landed near the Apache reservation",
    "The server runs Apache on BSD with GNU tools",
    "The museum is open to the general public free of charge",
    "All seats are reserved, and all citizens have equal rights",
    "The House of Commons debated a creative solution",
    "Please cc the team by Monday",
    "Version 3 of the software is available, and version 4.0 will follow",
    "This work is subject to the terms of the treaty",
    "The domain name of this project is public",
    "You should have received a copy of the agenda along with this letter",
    "Permission was granted to use the hall provided that it is left clean",
]

STOP_WORDS = (
    "a an and any are as at be by can for from has have he in into is it its may not of on or she "
    "should that the this to was will with you"
)
