"""Default training data for the licence classifier."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _build_creative_commons_notices(*codes: str) -> list[str]:
    names = (
        "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        for code in codes
    )
    return [
        *(f"Licensed under CC {code}" for code in codes),
        *(
            f"Licensed under a Creative Commons {name} International License"
            for name in names
        ),
    ]


# Common licence notices and opening lines of licence texts, keyed by licence family.
NOTICES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Distributed under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY": [
        *_build_creative_commons_notices("BY"),
        "This is an open access article distributed under the terms of the Creative Commons Attribution License, which "
        "permits unrestricted use, distribution, and reproduction in any medium",
    ],
    "CC-BY-NC": _build_creative_commons_notices("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "CC-BY-ND": _build_creative_commons_notices("BY-ND"),
    "CC-BY-SA": _build_creative_commons_notices("BY-SA"),
    "GPL": [
        "Licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "Released under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced, stored or transmitted in any form without the prior written "
        "permission of the publisher",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "Made available under the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
}

# Introductory phrases shared by notices of all licence families.
NOTICE_PREFIXES = [
    "This work is licensed under",
    "This software is released under",
    "Released under",
    "Distributed under the terms of",
    "The code is available under",
]

# Sentences that share vocabulary with licence notices but do not declare a known licence.
HARD_NEGATIVES = [
    "She was licensed to practise medicine in the state",
    "You need a fishing license under the new rules",
    "The general public is invited to attend free of charge",
    "All seats are reserved for members",
    "Human rights are protected under the law",
    "Tables may be reserved by all guests",
    "He studied at MIT and was released from his contract",
    "The Apache helicopter entered service in version 2",
    "The gnu is a large antelope of the plains",
    "Permission was granted to use the hall for any purpose",
    "The House of Commons debated the creative industries",
    "Redistribution of income takes many forms",
    "This work was supported by a grant from the foundation",
    "The software was updated to version 3 and the source code was moved",
    "The prisoner was released under the terms of the agreement",
    "The drug is licensed under the name of its maker",
    "Licensed under a separate agreement with the vendor",
    "The domain name is public",
    "A copy of this file may be obtained from the library",
    "Firefox is a browser published by Mozilla",
]
