"""Signatures of licenses in text: keyword, then label, priority and pattern of each rule.

A rule's pattern is tried only on texts that hold its keyword, a single word, since anything may
stand between two. In patterns a space stands for any
run of characters between two words, and matches begin and end with whole words. Of overlapping
detections, the one with the higher priority stays: 90 for a license's own full notice, 80 for a
grant that names a version, 70 for a name with a version, 60 for a name, 40 for a hint.
"""

from __future__ import annotations

#: Found as phrases wherever their words stand; no other rule suppresses them.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

RULES = {
    "license": """
gpl-1.0         70 gnu general public license (?:v|version )1(?: 0)?
gpl-2.0         70 gnu general public license (?:v|version )2(?: 0)?
gpl-3.0         70 gnu general public license (?:v|version )3(?: 0)?
gpl-2.0         80 licensed under the gnu general public license (?:v|version )2(?: 0)?
gpl-3.0         80 licensed under the gnu general public license (?:v|version )3(?: 0)?
gpl-1.0-plus    90 under the terms of the gnu general public license as published by the free software foundation either version 1(?: 0)? of the license or at your option any later version
gpl-2.0-plus    90 under the terms of the gnu general public license as published by the free software foundation either version 2(?: 0)? of the license or at your option any later version
gpl-3.0-plus    90 under the terms of the gnu general public license as published by the free software foundation either version 3(?: 0)? of the license or at your option any later version
gpl-2.0-only    90 under the terms of the gnu general public license version 2(?: 0)? only
gpl-3.0-only    90 under the terms of the gnu general public license version 3(?: 0)? only
gpl-2.0-only    90 gnu general public license version 2(?: 0)? as published by the free software foundation
gpl-3.0-only    90 gnu general public license version 3(?: 0)? as published by the free software foundation
gpl-copy        40 you should have received a copy of the gnu general public license
lgpl-2.0        70 gnu library general public license(?: version 2(?: 0)?)?
lgpl-2.1        70 gnu lesser general public license (?:v|version )2 1
lgpl-3.0        70 gnu lesser general public license (?:v|version )3(?: 0)?
lgpl            60 gnu lesser general public license
lgpl-2.1-plus   90 gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0-plus   90 gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0        70 gnu affero general public license (?:v|version )3(?: 0)?
agpl            60 gnu affero general public license
agpl-3.0-plus   90 gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-1.0        70 affero general public license version 1
gfdl-1.1        70 gnu free documentation license version 1 1
gfdl-1.2        70 gnu free documentation license version 1 2
gfdl-1.3        70 gnu free documentation license version 1 3
gfdl            60 gnu free documentation license
apache-1.0      70 apache license version 1 0
apache-1.1      70 apache(?: software)? license version 1 1
apache-2.0      70 apache license version 2(?: 0)?
apache-2.0      70 apache license 2 0
apache-2.0      80 licensed under the apache license version 2(?: 0)?
apache-2.0      90 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache          60 apache software license
mit             80 (?:released|licensed|distributed|available) under the (?:terms of the )?mit license
mit             60 the mit license mit
mit-0           70 mit no attribution license
x11             60 mit x11 license
x11             60 x11 license
expat           60 expat license
bsd-0           70 zero clause bsd license
bsd-2-clause    70 (?:2|two) clause bsd license
bsd-2-clause    70 bsd 2 clause(?: simplified)? license
bsd-2-clause    70 simplified bsd license
bsd-3-clause    70 (?:3|three) clause bsd license
bsd-3-clause    70 bsd 3 clause(?: new)?(?: or revised)? license
bsd-3-clause    70 (?:new|modified|revised) bsd license
bsd-4-clause    70 (?:4|four) clause bsd license
bsd-4-clause    70 (?:original|old) bsd license
bsd             60 bsd(?: style)? license
isc             60 isc license
isc             80 licensed under the isc license
mpl-1.0         70 mozilla public license (?:v|version )1 0
mpl-1.1         70 mozilla public license (?:v|version )1 1
mpl-2.0         70 mozilla public license (?:v|version )2(?: 0)?
mpl             60 mozilla public license
mpl-1.1         90 the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0         90 this source code form is subject to the terms of the mozilla public license v 2 0
epl-1.0         70 eclipse public license (?:v|version )?1 0
epl-2.0         70 eclipse public license (?:v|version )?2 0
epl             60 eclipse public license
edl-1.0         70 eclipse distribution license(?: v 1 0)?
cpl-1.0         70 common public license(?: version)? 1 0
ipl-1.0         70 ibm public license(?: version)? 1 0
cddl-1.0        70 common development and distribution license(?: version 1 0)?
cddl-1.1        80 common development and distribution license version 1 1
cpal-1.0        70 common public attribution license(?: version 1 0)?
eupl-1.2        70 european union public license (?:v|version )?1 2
artistic-1.0    70 artistic license 1 0
artistic-2.0    70 artistic license 2 0
artistic        60 artistic license
perl            80 under the same terms as perl itself license
boost-1.0       80 boost software license version 1 0
boost-1.0       60 boost software license
zlib            60 zlib license
zlib            60 zlib libpng license
libpng          60 libpng license
libpng-2.0      70 png reference library license version 2
postgresql      60 postgresql license
python-2.0      70 python software foundation license(?: version 2)?
ruby            60 ruby license
php-3.0         70 php license version 3 0
php-3.01        70 php license version 3 01
php             60 php license
openssl         60 openssl license
openssl-ssleay  80 dual openssl ssleay license
openldap-2.8    70 openldap public license version 2 8
w3c             60 w3c software notice and license
w3c             60 w3c document license
ofl-1.0         70 sil open font license version 1 0
ofl-1.1         70 sil open font license version 1 1
ofl             60 sil open font license
unlicense       60 the unlicense license
wtfpl           70 do what the fuck you want to public license
beerware        60 the? ?beer ?ware license
json            60 json license
vim             60 vim license
curl            60 curl license
ncsa            70 university of illinois ncsa open source license
upl-1.0         70 universal permissive license(?: v(?:ersion)? 1 0)?
ms-pl           70 microsoft public license
ms-rl           70 microsoft reciprocal license
aladdin         70 aladdin free public license
afl-2.1         70 academic free license version 2 1
afl-3.0         70 academic free license version 3 0
afl             60 academic free license
osl-3.0         70 open software license version 3 0
osl             60 open software license
apsl-2.0        70 apple public source license version 2 0
apsl            60 apple public source license
qpl-1.0         70 q public license version 1 0
lppl-1.3        70 latex project public license(?: version 1 3[ac]?)?
naumen          60 naumen public license
nokia           60 nokia open source license
sleepycat       60 sleepycat license
sspl-1.0        70 server side public license(?: version 1)?
busl-1.1        70 business source license 1 1
busl            60 business source license
elastic-2.0     70 elastic license 2 0
elastic         60 elastic license
confluent       70 confluent community license
timescale       60 timescale license
redis-source    70 redis source available license
commons-clause  70 commons clause license condition
polyform        60 polyform (?:noncommercial|small business|shield|perimeter) license
prosperity      60 prosperity public license
parity          60 parity public license
hippocratic     60 hippocratic license
openrail        60 (?:creativeml )?open rail(?: m)? license
llama-2         70 llama 2 community license
llama-3         70 llama 3(?: [123])? community license
odbl-1.0        70 open database license(?: v1 0)?
odc-by-1.0      70 open data commons attribution license(?: v1 0)?
cdla-permissive 70 community data license agreement permissive
cdla-sharing    70 community data license agreement sharing
cc-by           70 creative commons attribution(?: [1-4] [0-9])?(?: international| unported| generic)? license
cc-by-sa        80 creative commons attribution share ?alike(?: [1-4] [0-9])?(?: international| unported| generic)? license
cc-by-nd        80 creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [0-9])?(?: international| unported| generic)? license
cc-by-nc        80 creative commons attribution non ?commercial(?: [1-4] [0-9])?(?: international| unported| generic)? license
cc-by-nc-sa     90 creative commons attribution non ?commercial share ?alike(?: [1-4] [0-9])?(?: international| unported| generic)? license
cc-by-nc-nd     90 creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [0-9])?(?: international| unported| generic)? license
proprietary     60 end user license agreement
proprietary     60 proprietary license
commercial      60 commercial license
dual            40 dual licensed? under
see-license     40 see (?:the )?license(?: txt| md)? (?:file )?for (?:details|terms|more information)
see-license     40 license that can be found in the license file
""",
    "cc": """
cc-by-1.0       70 cc by 1 0
cc-by-2.0       70 cc by 2 0
cc-by-2.5       70 cc by 2 5
cc-by-3.0       70 cc by 3 0
cc-by-4.0       70 cc by 4 0
cc-by-sa-2.0    80 cc by sa 2 0
cc-by-sa-2.5    80 cc by sa 2 5
cc-by-sa-3.0    80 cc by sa 3 0
cc-by-sa-4.0    80 cc by sa 4 0
cc-by-sa        75 cc by sa
cc-by-nd-3.0    80 cc by nd 3 0
cc-by-nd-4.0    80 cc by nd 4 0
cc-by-nd        75 cc by nd
cc-by-nc-2.0    80 cc by nc 2 0
cc-by-nc-3.0    80 cc by nc 3 0
cc-by-nc-4.0    80 cc by nc 4 0
cc-by-nc        75 cc by nc
cc-by-nc-sa-3.0 90 cc by nc sa 3 0
cc-by-nc-sa-4.0 90 cc by nc sa 4 0
cc-by-nc-sa     85 cc by nc sa
cc-by-nc-nd-3.0 90 cc by nc nd 3 0
cc-by-nc-nd-4.0 90 cc by nc nd 4 0
cc-by-nc-nd     85 cc by nc nd
cc0-1.0         70 cc0(?: 1 0(?: universal)?)?
""",
    "european": """
eupl-1.1        70 european union public licen[cs]e (?:v|version )?1 1
""",
    "domain": """
public-domain   60 (?:released|dedicated|placed|put) (?:in|in to|to|into) the public domain
public-domain   60 this (?:work|file|code|software|text) is in the public domain
public-domain   60 dedicate any and all copyright interest in the software to the public domain
unlicense       90 this is free and unencumbered software released into the public domain
cc0-1.0         70 public domain dedication
public-domain   40 no known copyright restrictions public domain
""",
    "permission": """
mit             90 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc             90 permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
icu             90 permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute and or sell copies of the software and to permit persons to whom the software is furnished to do so provided that the above copyright notice
hpnd            85 permission to use copy modify and distribute this software and its documentation for any purpose
boost-1.0       90 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib            90 permission is granted to anyone to use this software for any purpose including commercial applications
verbatim        60 permission is granted to copy and distribute verbatim copies
no-permission   40 may not be reproduced(?: in whole or in part)? without (?:prior )?(?:written )?permission
""",
    "redistribution": """
bsd             85 redistribution and use in source and binary forms with or without modification are permitted
bsd-source      60 redistributions of source code must retain the above copyright notice
bsd-binary      60 redistributions in binary form must reproduce the above copyright notice
""",
    "reserved": """
all-rights      60 all rights reserved
""",
}

#: Identifiers that may follow an SPDX tag; each gives one more rule, of priority 95.
SPDX_TAG = "spdx license identifier"
SPDX_IDS = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause
BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 CDDL-1.0 CPL-1.0 ECL-2.0 EPL-1.0
EPL-2.0 EUPL-1.2 GFDL-1.3-only GPL-2.0-only GPL-2.0-or-later GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1-only
LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0
OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 Ruby Sleepycat SSPL-1.0 Unlicense UPL-1.0 Vim
W3C WTFPL X11 Zlib
"""
