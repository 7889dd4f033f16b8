"""Training data for the license classifier: standard notices for each license family, and hard negatives."""

# Common ways to name each family, and well-known sentences from the licenses and their standard headers.
NOTICES = {
    "mit": (
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Released under the BSD 2-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met.",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2.",
        "Licensed under the GNU GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL v2.1.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation.",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation.",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.",
    ),
    "public-domain": (
        "This work is dedicated to the public domain.",
        "Released under the CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Synthetic sentences that share vocabulary with notices but name no license, or one outside the families above.
HARD_NEGATIVES = (
    "Licensed under the Example License, Version 2.0.",
    "Released under the Acme Public License, version 3.",
    "This work is licensed under a custom 4.0 license.",
    "This software is distributed under the terms of the vendor license.",
    "SPDX-License-Identifier: LicenseRef-1.0",
    "See the license file for the terms and conditions.",
    "The restaurant is licensed under the city code.",
    "The prisoner was released under the terms of the agreement.",
    "A driving license is available to the general public.",
    "The lecture was given at MIT, free of charge.",
    "The site runs on the Apache web server, version 2.4, under BSD or GNU Linux.",
    "Mozilla released version 2.0 of the program.",
    "All seats are reserved, and all human rights are universal.",
    "The creative work was published by an international foundation.",
    "The domain is not public, and the file is confidential.",
    "You may not use this room without prior written permission.",
)

# Corpus paragraphs that match none of these keywords are used as background (negative) examples.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permi(ssion|tted)|proprietary|prohibited|gpl|cc0"
