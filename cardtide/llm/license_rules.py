"""License detection rules, in descending order of priority.

Each rule has a label, keywords and a regular expression, and is evaluated only if the text contains
one of its keywords. Patterns match whole words in normalized text (lowercased, single-spaced and
without punctuation): "Apache License, Version 2.0" becomes ``apache license version 2 0``. In the
tables, ``LICENSE`` expands to both spellings, ``V`` to an optional "version" or "v", and ``~`` to
up to five arbitrary words. Rules labelled ``-`` identify no license and only suppress other matches.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``base`` matches are reported even if a higher-priority rule covers them."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    base: bool = False


_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "V": "(?:version |v ?)?",
    "~ ": "(?:[^ ]+ ){0,5}?",
}

# False positives: phrases that resemble a license statement but are not one.
_NEGATION_RULES = """
- gpl,agpl,lgpl,mit (?:not|never) (?:licensed|released) under (?:the )?(?:gnu )?(?:[al]?gpl|mit)
- unlike unlike the (?:gnu )?(?:[al]?gpl|mit|bsd|apache)(?: LICENSE)?
- compatible,incompatible (?:in)?compatible with the (?:gnu )?(?:[al]?gpl|mit|bsd|apache) LICENSE
- domain (?:not|never) (?:been )?(?:placed |released )?in(?:to)? the public domain
- plate,plates (?:mit|bsd|isc) LICENSE plates?
"""

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_RULES = """
mit obtaining permission is hereby granted free of charge to any person obtaining a copy
mit substantial this permission notice shall be included in all copies or substantial portions
isc hereby with or without fee is hereby granted provided that the above copyright notice
0bsd hereby with or without fee is hereby granted the software is provided as is
bsd-4-clause advertising all advertising materials mentioning features or use of this software
bsd-3-clause endorse may (?:not )?be used to endorse or promote products derived from this software
bsd redistribution redistribution and use in source and binary forms with or without modification
bsd redistributions redistributions of source code must retain the above copyright notice
bsd-3-clause-clear patent no express or implied licenses to any party s patent rights are granted
apache-2.0 apache licensed to the apache software foundation (?:asf )?under one or more
apache-2.0 reproduction terms and conditions for use reproduction and distribution
apache-1.1 apache this product includes software developed by the apache software foundation
agpl-3.0-or-later affero affero general public LICENSE as published by ~ either version 3
lgpl-3.0-or-later lesser lesser general public LICENSE as published by ~ either version 3
lgpl-2.1-or-later lesser lesser general public LICENSE as published by ~ either version 2 1
lgpl-2.0-or-later library library general public LICENSE as published by ~ either version 2
gpl-3.0-or-later gnu gnu general public LICENSE as published by ~ either version 3
gpl-2.0-or-later gnu gnu general public LICENSE as published by ~ either version 2
gpl-3.0 copyleft is a free copyleft LICENSE for software and other kinds of works
gfdl invariant with no invariant sections (?:with )?no front cover texts
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
epl accompanying this program and the accompanying materials are made available under the terms
unlicense unencumbered this is free and unencumbered software released into the public domain
cc0-1.0 waived has waived all copyright and related or neighbou?ring rights
zlib misrepresented the origin of this software must not be misrepresented
zlib altered altered source versions must be plainly marked as such
bsl-1.0 organization granted free of charge to any person or organization obtaining a copy
postgresql agreement for any purpose without fee and without a written agreement is hereby granted
openssl openssl this product includes software developed by the openssl project
ssleay cryptographic this product includes cryptographic software written by
json evil the software shall be used for good not evil
beerware beer you can buy me a beer in return
ofl-1.1 font permission is hereby granted free of charge to any person obtaining a copy of the font
fsfap royalty permitted in any medium without royalty provided the copyright notice
fsful unlimited gives unlimited permission to copy (?:and or )?distribute
hpnd supporting this permission notice appear in supporting documentation
x11 consortium the name of the x consortium shall not be used in advertising
artistic-or-gpl perl under the same terms as (?:the )?perl(?: 5 programming language system)? itself
ruby ruby under the same terms as ruby
commons-clause sell does not grant to you the right to sell the software
elastic-2.0 hosted may not provide the software to third parties as a hosted or managed service
busl-1.1 anniversary effective on the change date or the fourth anniversary
classpath-exception independent give you permission to link this library with independent modules
us-government government (?:is a )?work of the (?:u s|us|united states) (?:federal )?government
proprietary unauthorized,unauthorised unauthori[sz]ed (?:copying|reproduction|use) ~ prohibited
proprietary reproduced no part of this (?:publication|book|work|document|site) may be reproduced
proprietary rewritten may not be published broadcast rewritten or redistributed
"""

# URLs of license texts.
_URL_RULES = """
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by creativecommons creativecommons org licenses by
cc0-1.0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org (?:publicdomain mark|licenses publicdomain)
apache-2.0 apache apache org licenses license 2 0
agpl gnu gnu org licenses agpl
lgpl gnu gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)
gpl gnu gnu org (?:licenses|copyleft) (?:old licenses )?gpl
gfdl fdl gnu org (?:licenses|copyleft) fdl
mit opensource opensource org licenses? mit
bsd opensource opensource org licenses? bsd license
isc opensource opensource org licenses? isc
mpl-2.0 mozilla mozilla org (?:en us )?mpl 2 0
epl-2.0 eclipse eclipse org legal epl (?:2 0|v20)
epl-1.0 eclipse eclipse org legal epl v10
bsl-1.0 boost boost org license 1 0
ofl-1.1 sil scripts sil org ofl
unlicense unlicense unlicense org
odbl-1.0 opendatacommons opendatacommons org licenses odbl
ogl-uk nationalarchives nationalarchives gov uk doc open government licence
lppl lppl latex project org lppl
php-3.01 php php net license 3 01
"""

# Full license names, most specific first.
_NAME_RULES = """
agpl-3.0 affero (?:gnu )?affero general public LICENSE (?:agpl )?V3(?: 0)?
agpl-1.0 affero affero general public LICENSE V1(?: 0)?
agpl affero (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl-3.0 lesser (?:gnu )?lesser general public LICENSE (?:lgpl )?V3(?: 0)?
lgpl-2.1 lesser (?:gnu )?lesser general public LICENSE (?:lgpl )?V2 1
lgpl-2.0 library (?:gnu )?library general public LICENSE V2(?: 0)?
lgpl lesser,library (?:gnu )?(?:lesser|library) (?:general public LICENSE|gpl)
gpl-3.0 general (?:gnu )?general public LICENSE (?:gpl )?V3(?: 0)?
gpl-2.0 general (?:gnu )?general public LICENSE (?:gpl )?V2(?: 0)?
gpl-1.0 general (?:gnu )?general public LICENSE V1(?: 0)?
gpl-3.0 gnu version 3 of the gnu general public LICENSE
gpl-2.0 gnu version 2 of the gnu general public LICENSE
gpl gnu gnu (?:general )?public LICENSE
gfdl-1.3 documentation (?:gnu )?free documentation LICENSE V1 3
gfdl-1.2 documentation (?:gnu )?free documentation LICENSE V1 2
gfdl documentation (?:gnu )?free documentation LICENSE
apache-2.0 apache apache (?:software )?LICENSE V2(?: 0)?
apache-1.1 apache apache (?:software )?LICENSE V1 1
apache apache apache (?:software )?LICENSE
mit-0 mit mit no attribution(?: LICENSE)?
mit mit,expat (?:mit|expat) (?:x11 |style |software )?LICENSE
x11 x11 x11 LICENSE
bsd-4-clause bsd (?:(?:4|four) clause|original) bsd LICENSE
bsd-3-clause bsd (?:(?:3|three) clause|new|modified|revised) bsd LICENSE
bsd-2-clause bsd,freebsd (?:(?:2 clause|two clause|simplified) bsd|freebsd) LICENSE
0bsd bsd (?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd bsd bsd (?:style |like )?LICENSE
isc isc isc LICENSE
mpl-2.0 mozilla mozilla public LICENSE V2(?: 0)?
mpl-1.1 mozilla mozilla public LICENSE V1 1
mpl mozilla mozilla public LICENSE
epl-2.0 eclipse eclipse public LICENSE V2(?: 0)?
epl-1.0 eclipse eclipse public LICENSE V1(?: 0)?
epl eclipse eclipse public LICENSE
edl-1.0 eclipse eclipse distribution LICENSE
cddl-1.1 distribution common development and distribution LICENSE (?:cddl )?V1 1
cddl distribution common development and distribution LICENSE
cpal-1.0 attribution common public attribution LICENSE
cpl-1.0 license,licence common public LICENSE
eupl-1.2 european european union public LICENSE (?:eupl )?V1 2
eupl european european union public LICENSE
cc-by-nc-nd attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc attribution (?:creative commons )?attribution non ?commercial
cc-by-nd attribution (?:creative commons )?attribution no ?deriv(?:ative)?s?
cc-by-sa attribution (?:creative commons )?attribution share ?alike
cc-by attribution creative commons attribution
cc-by attribution attribution [1-4] [05] (?:international|unported|generic)
cc0-1.0 commons creative commons (?:zero|cc0|public domain dedication)
cc-by-nc namensnennung (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa namensnennung (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd namensnennung (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by namensnennung creative commons namensnennung
cc-by-nc commerciale (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa partage (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial
cc-by-sa atribución,reconocimiento (?:atribución|reconocimiento) compartir ?igual
artistic-2.0 artistic artistic LICENSE V2(?: 0)?
artistic artistic (?:perl|clarified|under the) artistic LICENSE(?! V2)
bsl-1.0 boost boost software LICENSE
zlib zlib zlib (?:libpng )?LICENSE
libpng libpng,png (?:libpng|png reference library) LICENSE
python-2.0 python python software foundation LICENSE
php-3.01 php php LICENSE
ruby ruby ruby LICENSE
postgresql postgresql postgresql LICENSE
openssl openssl openssl LICENSE
openldap openldap openldap public LICENSE
curl curl curl LICENSE
vim vim vim LICENSE
tcl tcl tcl tk LICENSE
icu icu icu LICENSE
unicode unicode unicode (?:inc )?LICENSE
w3c w3c w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
ncsa ncsa (?:university of illinois )?ncsa open source LICENSE
afl-3.0 academic academic free LICENSE
osl-3.0 license,licence open software LICENSE
ecl-2.0 educational educational community LICENSE
upl-1.0 permissive universal permissive LICENSE
blueoak-1.0.0 oak blue oak model LICENSE
ms-pl microsoft microsoft public LICENSE
ms-rl reciprocal microsoft reciprocal LICENSE
rpl reciprocal reciprocal public LICENSE
apsl apple apple public source LICENSE
ipl-1.0 ibm ibm public LICENSE
spl-1.0 sun sun public LICENSE
sissl standards sun industry standards source LICENSE
npl netscape netscape public LICENSE
qpl-1.0 q q public LICENSE
zpl zope zope public LICENSE
erlang erlang erlang public LICENSE
lucent lucent lucent public LICENSE
nasa-1.3 nasa nasa open source agreement
lppl latex latex project public LICENSE
cecill cecill cecill (?:[bc] )?(?:free software )?LICENSE
mulanpsl mulan mulan (?:permissive software LICENSE|psl)
sleepycat sleepycat sleepycat (?:public )?LICENSE
eiffel eiffel eiffel forum LICENSE
ofl-1.1 font (?:sil )?open font LICENSE
ubuntu-font ubuntu ubuntu font LICENSE
ipa ipa ipa font LICENSE
odbl-1.0 database open database LICENSE
odc-by commons open data commons attribution LICENSE
pddl-1.0 dedication public domain dedication and LICENSE
cdla-permissive permissive community data LICENSE agreement permissive
cdla-sharing sharing community data LICENSE agreement sharing
ogl-canada canada open government LICENSE canada
ogl-uk government open government LICENSE
etalab-2.0 ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
free-art art (?:free art LICENSE|licence art libre)
opl publication open publication LICENSE
open-game game open game LICENSE
cern-ohl cern cern (?:open hardware LICENSE|ohl)
solderpad solderpad solderpad hardware LICENSE
sspl-1.0 server server side public LICENSE
busl-1.1 business business source LICENSE
elastic-2.0 elastic elastic LICENSE
fsl functional functional source LICENSE
confluent confluent confluent community LICENSE
polyform-noncommercial polyform polyform non ?commercial
polyform polyform polyform (?:shield|strict|perimeter|small business|internal use)
prosperity prosperity prosperity public LICENSE
hippocratic hippocratic hippocratic LICENSE
commons-clause commons commons clause
openrail responsible,openrail (?:responsible ai LICENSE|openrail)
unlicense unlicense the unlicense
"""

# Short identifiers, as in package metadata and SPDX tags.
_IDENTIFIER_RULES = """
agpl-3.0 agpl,agpl3,agplv3 agpl(?:v?3| V3)(?: 0)?
lgpl-3.0 lgpl,lgpl3,lgplv3 lgpl(?:v?3| V3)(?: 0)?
lgpl-2.1 lgpl,lgpl2,lgplv2 lgpl(?:v?2| V2) 1
lgpl-2.0 lgpl,lgpl2,lgplv2 lgpl(?:v?2| V2)(?: 0)?
gpl-3.0-or-later gpl,gpl3,gplv3 gpl(?:v?3| V3)(?: 0)? or (?:any )?later
gpl-2.0-or-later gpl,gpl2,gplv2 gpl(?:v?2| V2)(?: 0)? or (?:any )?later
gpl-3.0 gpl,gpl3,gplv3 gpl(?:v?3| V3)(?: 0)?
gpl-2.0 gpl,gpl2,gplv2 gpl(?:v?2| V2)(?: 0)?
apache-2.0 apache (?:identifier|LICENSE|under(?: the)?) apache V2(?: 0)?
apache-2.0 apache apache V2(?: 0)? LICENSEd?
mit-0 mit (?:identifier|LICENSE) mit 0
mit mit (?:identifier|LICENSE|(?:licensed|released) under(?: the)?) mit
mit mit mit licensed
isc isc (?:identifier|LICENSE) isc
zlib zlib (?:identifier|LICENSE) zlib
bsd-4-clause bsd bsd 4 clause
bsd-3-clause bsd bsd 3 clause
bsd-2-clause bsd bsd 2 clause
0bsd 0bsd 0bsd
mpl-2.0 mpl,mpl2,mplv2 mpl(?:v?2| V2)(?: 0)?
mpl-1.1 mpl mpl V1 1
epl-2.0 epl epl V2 0
epl-1.0 epl epl V1 0
eupl-1.2 eupl eupl V1 2
cddl cddl cddl V1 [01]
bsl-1.0 bsl bsl 1 0
busl-1.1 busl busl 1 1
sspl-1.0 sspl sspl V1
ofl-1.1 ofl ofl V1 1
odbl-1.0 odbl odbl
artistic-2.0 artistic artistic 2 0
wtfpl wtfpl wtfpl
cc-by-nc-nd cc cc by nc nd
cc-by-nc-sa cc cc by nc sa
cc-by-nc cc cc by nc
cc-by-nd cc cc by nd
cc-by-sa cc cc by sa
cc-by cc cc by [1-4] [05]
cc0-1.0 cc0 cc0
"""

# Literal phrases that are counted in every report.
_BASE_RULES = """
cc-by cc cc by
gpl general general public license
reserved reserved all rights reserved
"""

# Weak signals that license terms apply, without identifying a specific license.
_HINT_RULES = """
agpl agpl (?:gnu|under the) agpl
lgpl lgpl (?:gnu|under the) lgpl
gpl gpl (?:gnu|under the) gpl
gfdl gfdl gfdl
creative-commons commons creative commons LICENSE
some-reserved reserved some rights reserved
public-domain reserved no rights reserved
public-domain domain (?:placed|released|dedicated|is) (?:in|into|to) the public domain
reserved vorbehalten alle rechte vorbehalten
reserved réservés tous droits réservés
reserved reservados todos (?:los derechos|os direitos) reservados
reserved riservati tutti i diritti (?:sono )?riservati
reserved voorbehouden alle rechten voorbehouden
proprietary proprietary (?:proprietary and confidential|confidential and proprietary)
proprietary agreement end user LICENSE agreement
proprietary written without (?:the )?(?:prior|express) written (?:permission|consent)
non-commercial commercial,noncommercial for (?:personal )?non ?commercial (?:use|purposes) only
research-only research,academic for (?:research|academic) (?:use|purposes) only
copyright copyright copyright (?:c |© )?(?:19|20)[0-9]{2}
copyright © © (?:19|20)[0-9]{2}
"""


def parse(table: str, confidence: float, base: bool = False) -> list[LicenseRule]:
    """Parse a rule table in which each line has a label, comma-separated keywords and a pattern."""
    rules = []
    for line in table.strip().splitlines():
        raw_label, keywords, pattern = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        label = None if raw_label == "-" else raw_label
        rules.append(
            LicenseRule(label, tuple(keywords.split(",")), pattern, confidence, base)
        )
    return rules


RULES = (
    *parse(_NEGATION_RULES, 0.0),
    *parse(_LICENSE_TEXT_RULES, 0.99),
    *parse(_URL_RULES, 0.95),
    *parse(_NAME_RULES, 0.9),
    *parse(_IDENTIFIER_RULES, 0.8),
    *parse(_BASE_RULES, 0.6, base=True),
    *parse(_HINT_RULES, 0.4),
)
