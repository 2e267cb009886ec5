"""Signatures of software and content licenses.

Each line: label; keyword that the text must contain; regular expression. They
are read from top to bottom and the first of two rules that match the same
words wins. Texts are lower-cased words joined by one space, so "Version 2.0"
reads ``version 2 0``. A keyword without "licen" in its rule must be rare in prose, as
it decides which texts are looked at at all. ``V`` in a rule stands for an optional "version" or "v".
"""

from __future__ import annotations

RULES = r"""
agpl-3.0; affero; gnu affero general public license V3( 0)?
agpl-3.0; agpl; agpl ?V3( 0)?
agpl-1.0; affero; affero general public license V1( 0)?
agpl; affero; (gnu )?affero (general public )?license
agpl; agpl; agpl(v3)?
lgpl-3.0; lesser; (gnu )?lesser general public license V3( 0)?
lgpl-3.0; lgpl; lgpl ?V3( 0)?
lgpl-2.1; lesser; (gnu )?lesser general public license V2 1
lgpl-2.1; lgpl; lgpl ?V2 1
lgpl-2.0; library; (gnu )?library general public license V2( 0)?
lgpl; lesser; (gnu )?lesser general public license
lgpl; library; (gnu )?library general public license
lgpl; lgpl; lgpl
gpl-3.0; general public; (gnu )?general public license V3( 0)?
gpl-3.0; gpl; (gnu )?gpl ?V3( 0)?
gpl-3.0; gnu.org; gnu org licenses gpl 3 0
gpl-2.0; general public; (gnu )?general public license V2( 0)?
gpl-2.0; gpl; (gnu )?gpl ?V2( 0)?
gpl-1.0; general public; (gnu )?general public license V1( 0)?
gpl-2.0-classpath; classpath exception; gpl ?(V2 )?with (the )?classpath exception
gpl; general public; (gnu )?general public license
gpl; terms of the gnu; redistribute it and or modify it under the terms of the gnu
gfdl-1.3; documentation; gnu free documentation license V1 3
gfdl-1.2; documentation; gnu free documentation license V1 2
gfdl; documentation; gnu free documentation license
gfdl; gfdl; gfdl
apache-2.0; apache; apache license V2( 0)?
apache-2.0; apache; apache 2( 0)? license
apache-2.0; apache; apache software license V2( 0)?
apache-2.0; apache.org; apache org licenses license 2 0
apache-1.1; apache; apache (software )?license V1 1
apache-1.0; apache; apache (software )?license V1 0
apache; apache; apache (software )?license
apache; apache; licensed to the apache software foundation
mit; mit license; (the )?mit license
mit; licensed under; licensed under (the )?mit
mit; mit; license mit
mit; expat; expat license
mit; permission; permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0; no attribution; mit no attribution license
x11; x11 license; x11 license
isc; isc license; isc license
isc; permission; permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-4-clause; bsd; (4|four) clause bsd( license)?
bsd-4-clause; bsd; bsd 4 clause( license)?
bsd-4-clause; original bsd; original bsd license
bsd-3-clause; bsd; (3|three) clause bsd( license)?
bsd-3-clause; bsd; bsd 3 clause( license)?
bsd-3-clause; new bsd; new bsd license
bsd-3-clause; modified bsd; modified bsd license
bsd-3-clause; neither the name; neither the name of .{1,80} nor the names of its contributors may be used
bsd-2-clause; bsd; (2|two) clause bsd( license)?
bsd-2-clause; bsd; bsd 2 clause( license)?
bsd-2-clause; simplified bsd; simplified bsd license
bsd-2-clause; freebsd; freebsd license
0bsd; 0bsd; 0bsd
0bsd; zero clause; zero clause bsd( license)?
bsd; bsd license; bsd( style)? license
bsd; source and binary; redistribution and use in source and binary forms with or without modification are permitted
mpl-2.0; mozilla; mozilla public license V2( 0)?
mpl-2.0; mpl; mpl V2( 0)? license
mpl-1.1; mozilla; mozilla public license V1 1
mpl-1.1; mpl; mpl V1 1 license
mpl-1.0; mozilla; mozilla public license V1 0
mpl; mozilla; mozilla public license
npl-1.1; netscape; netscape public license V1 1
npl; netscape; netscape public license
epl-2.0; eclipse; eclipse public license V2( 0)?
epl-2.0; epl; epl V2( 0)? license
epl-1.0; eclipse; eclipse public license V1( 0)?
epl-1.0; epl; epl V1( 0)? license
epl; eclipse; eclipse public license
edl-1.0; eclipse; eclipse distribution license( V1( 0)?)?
cpl-1.0; common public; common public license( V1( 0)?)?
ipl-1.0; ibm public; ibm public license( V1( 0)?)?
cddl-1.1; common development; common development and distribution license V1 1
cddl-1.0; common development; common development and distribution license( V1( 0)?)?
cddl; cddl; cddl( V1( [01])?)?
eupl-1.2; european union; european union public licen[cs]e V1 2
eupl-1.1; european union; european union public licen[cs]e V1 1
eupl; european union; european union public licen[cs]e
eupl; eupl; eupl( V1 [012])?
cecill-2.1; cecill; cecill( free software)?( license)?( agreement)? V2 1
cecill-b; cecill; cecill b( license)?
cecill-c; cecill; cecill c( license)?
cecill; cecill; cecill
artistic-2.0; artistic; artistic license V2( 0)?
artistic-1.0; artistic; artistic license V1( 0)?
artistic; artistic; artistic license
perl; as perl; (under )?the same terms as perl( itself)?
bsl-1.0; boost; boost software license( V1( 0)?)?
busl-1.1; business source; business source license( V1 1)?
sspl-1.0; server side; server side public license( V1)?
elastic-2.0; elastic license; elastic license( V2( 0)?)?
commons-clause; commons clause; commons clause( license)?( condition)?( V1 0)?
polyform-noncommercial; polyform; polyform noncommercial license( V?1 0 0)?
polyform-small-business; polyform; polyform small business license( V?1 0 0)?
polyform; polyform; polyform [a-z]{1,20} license
zlib; zlib; zlib( libpng)? license
zlib; express or implied; this software is provided as is without any express or implied warranty in no event will the authors
libpng; libpng; libpng license( V2)?
openssl; openssl; openssl license
openssl; ssleay; ssleay license
php-3.01; php license; php license V3 01
php; php license; php license
python-2.0; python; python software foundation license( V2( 0)?)?
python-2.0; psf; psf license( agreement)?
ruby; ruby license; ruby license
postgresql; postgresql; postgresql licen[cs]e
ofl-1.1; open font; (sil )?open font license( V1 1)?
afl-3.0; academic free; academic free license( V3( 0)?)?
osl-3.0; open software; open software license( V3( 0)?)?
rpl-1.5; reciprocal; reciprocal public license( V1 5)?
ms-pl; microsoft public; microsoft public license
ms-rl; microsoft reciprocal; microsoft reciprocal license
upl-1.0; universal permissive; universal permissive license( V1( 0)?)?
ncsa; ncsa; (university of illinois )?ncsa( open source)? license
w3c; w3c; w3c software( notice and)? license
wtfpl; wtfpl; wtfpl
wtfpl; what the f; do what the f[a-z]{1,4} you want to public license
unlicense; unlicense; (the )?unlicense
unlicense; public domain; free and unencumbered software released into the public domain
beerware; beerware; beerware license
beerware; beer ware; beer ware license
json; json license; json license
json; not evil; shall be used for good not evil
vim; vim license; vim license
tcl; tcl license; tcl( tk)? license
curl; curl license; curl license
icu; icu license; icu license
unicode; unicode license; unicode license( V3)?
blueoak-1.0.0; blue oak; blue oak model license( V?1 0 0)?
mulan-2.0; mulan; mulan (permissive software|psl) license( V2)?
odbl-1.0; open database; open database license( V1 0)?
odbl-1.0; odbl; odbl( V1 0)?
odc-by-1.0; open data commons attribution; open data commons attribution license( V1 0)?
pddl-1.0; public domain dedication; (open data commons )?public domain dedication and license( V1 0)?
cdla-permissive; community data; community data license agreement permissive( V[12] 0)?
cdla-sharing; community data; community data license agreement sharing( V1 0)?
ogl-uk; open government; open government licen[cs]e( V[123]( 0)?)?
etalab-2.0; etalab; (etalab )?(open licence|licence ouverte)( V2 0)?
cc0-1.0; cc0; cc0( V?1 0)?( universal)?
cc0-1.0; creative commons; creative commons (cc0|zero)( V?1 0)?
cc-by-nc-nd; cc by; cc by nc nd( V?[1234] [05])?
cc-by-nc-sa; cc by; cc by nc sa( V?[1234] [05])?
cc-by-nc; cc by; cc by nc( V?[1234] [05])?
cc-by-nd; cc by; cc by nd( V?[1234] [05])?
cc-by-sa; cc by; cc by sa( V?[1234] [05])?
cc-by; cc by; cc by( V?[1234] [05])?
cc-by-nc-nd; creative commons; creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( V?[1234] [05])?
cc-by-nc-sa; creative commons; creative commons attribution non ?commercial share ?alike( V?[1234] [05])?
cc-by-nc; creative commons; creative commons attribution non ?commercial( V?[1234] [05])?
cc-by-nd; creative commons; creative commons attribution no ?deriv(ative)?s?( works)?( V?[1234] [05])?
cc-by-sa; creative commons; creative commons attribution share ?alike( V?[1234] [05])?
cc-by; creative commons; creative commons attribution( V?[1234] [05])?
cc-by-nc-nd; creativecommons; creativecommons org licenses by nc nd
cc-by-nc-sa; creativecommons; creativecommons org licenses by nc sa
cc-by-nc; creativecommons; creativecommons org licenses by nc
cc-by-nd; creativecommons; creativecommons org licenses by nd
cc-by-sa; creativecommons; creativecommons org licenses by sa
cc-by; creativecommons; creativecommons org licenses by
creative-commons; creative commons; creative commons license
public-domain; public domain; (is|are|released|placed|dedicated) (in|into|to) the public domain
all-rights-reserved; all rights; all rights reserved
proprietary; proprietary; (proprietary and confidential|proprietary license)
proprietary; end user; end user license agreement
"""

#: Weaker signs, used where no rule above matches the same words.
GENERIC_RULES = r"""
unknown; licensed under; licensed under (the |a |an )?([^ ]{1,30} ){1,6}license
unknown; license; (see|read) (the )?license( file)?( for details)?
unknown; released under; released under (the |a |an )?([^ ]{1,30} ){1,6}license
"""


def read_rules(table: str) -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) of each line, and for every label the tag that names it in source files."""
    rules = [tuple(part.strip() for part in line.split(";", 2)) for line in table.strip().splitlines()]
    rules = [(label, " ".join(key.replace(".", " ").split()), p) for label, key, p in rules]
    tags = []
    for label in dict.fromkeys(r[0] for r in rules if r[0] != "unknown"):
        words = label.replace("-", " ").replace(".", " ")
        tags.append((label, "spdx", f"spdx license identifier {words}( only| or later)?"))
    return [(label, key, p.replace("V", "(version |v )?v?")) for label, key, p in tags + rules]
