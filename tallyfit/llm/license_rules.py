"""Detection rules for licenses and other rights statements, in priority order.

Each pattern is a regex over lowercased words joined by single spaces, so ``GPL-2.0+`` is normalised
to ``gpl 2 0``. It must match whole words, may use only ``\\w`` and ``\\d`` as wildcards, and must
not repeat any subpattern containing a space, which bounds the number of words in a match.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules only suppress overlapping lower-priority matches.

    Matches of a ``base`` rule are always reported, regardless of overlapping detections.
    """

    label: str | None
    pattern: str
    priority: int
    confidence: float
    base: bool = False


def _parse_rules(
    priority: int, confidence: float, table: str, base: bool = False
) -> list[Rule]:
    """Parse one rule per line: a label (``-`` for none) and a pattern that may use shorthands."""
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [
        Rule(
            None if label == "-" else label,
            _expand_shorthands(pattern),
            priority,
            confidence,
            base,
        )
        for label, pattern in rows
    ]


def _expand_shorthands(pattern: str) -> str:
    for shorthand, expansion in _SHORTHANDS.items():
        pattern = pattern.replace(shorthand, expansion)
    return pattern


_SHORTHANDS = {
    "<license>": "(license|licence)",
    "<licensed>": "(licensed|licenced|released|distributed|available|published|covered)",
    "<granted>": "permission is hereby granted free of charge to any person",
    "<spdx>": "spdx license identifier",
    "<v>": "(version |ver |v |v)?",
    "<cc>": "creative commons",
    "<nc>": "(noncommercial|non commercial)",
    "<nd>": "(noderivatives|noderivs|no derivatives|no derivative works)",
    "<sa>": "(sharealike|share alike)",
    "<gpl>": "general public (license|licence)",
}

# Negated license statements and false positives that resemble license names.
_NEGATION_PATTERNS = r"""
-  (not|never) <licensed> (under|by) (the |a |an )?\w+( \w+)?
-  no longer <licensed> (under|by) (the |a |an )?\w+( \w+)?
-  not (in|into|part of) the public domain
-  (compatible|incompatible) with (the )?\w+( \w+)?
-  (gpl|lgpl|agpl) (compatible|incompatible)
-  mit <license> plates?
-  public domain (name|names|registry)
"""

# SPDX identifiers and license URLs.
_SPDX_TAG_PATTERNS = r"""
mit            <spdx> mit
mit-0          <spdx> mit 0
apache-2       <spdx> apache 2 0
apache-1.1     <spdx> apache 1 1
bsd-0          <spdx> 0bsd
bsd-2          <spdx> bsd 2 clause
bsd-3          <spdx> bsd 3 clause
bsd-4          <spdx> bsd 4 clause
isc            <spdx> isc
zlib           <spdx> zlib
boost-1        <spdx> bsl 1 0
gpl-2          <spdx> gpl 2 0
gpl-3          <spdx> gpl 3 0
lgpl-2         <spdx> lgpl 2 0
lgpl-2.1       <spdx> lgpl 2 1
lgpl-3         <spdx> lgpl 3 0
agpl-3         <spdx> agpl 3 0
gfdl           <spdx> gfdl 1 [123]
mpl-1.1        <spdx> mpl 1 1
mpl-2          <spdx> mpl 2 0
epl-1          <spdx> epl 1 0
epl-2          <spdx> epl 2 0
eupl           <spdx> eupl 1 [012]
cddl           <spdx> cddl 1 [01]
artistic-2     <spdx> artistic 2 0
unlicense      <spdx> unlicense
cc0            <spdx> cc0 1 0
ofl            <spdx> ofl 1 [01]
python-2       <spdx> (python|psf) 2 0
postgresql     <spdx> postgresql
ncsa           <spdx> ncsa
busl-1.1       <spdx> busl 1 1
sspl-1         <spdx> sspl 1 0
elastic-2      <spdx> elastic 2 0
proprietary    <spdx> (licenseref )?(proprietary|unlicensed)
mit            opensource org (license|licenses) mit
bsd-2          opensource org (license|licenses) bsd 2 clause
bsd-3          opensource org (license|licenses) bsd 3 clause
isc            opensource org (license|licenses) isc
apache-2       apache org licenses license 2 0
apache-1.1     apache org licenses license 1 1
gpl            gnu org (licenses|copyleft) gpl
gpl-2          gnu org licenses (old licenses )?gpl 2 0
gpl-3          gnu org licenses gpl 3 0
lgpl-2.1       gnu org licenses (old licenses )?lgpl 2 1
lgpl-3         gnu org licenses lgpl 3 0
agpl-3         gnu org licenses agpl( 3 0)?
gfdl           gnu org (licenses|copyleft) fdl
mpl-2          mozilla org (en us )?mpl 2 0
epl-1          eclipse org legal epl v10
epl-2          eclipse org legal epl (2 0|v20)
boost-1        boost org license 1 0
unlicense      unlicense org
wtfpl          wtfpl net
ofl            scripts sil org ofl
odbl           opendatacommons org licenses odbl
odc-by         opendatacommons org licenses by
pddl           opendatacommons org licenses pddl
cc-by          creativecommons org licenses by
cc-by-sa       creativecommons org licenses by sa
cc-by-nd       creativecommons org licenses by nd
cc-by-nc       creativecommons org licenses by nc
cc-by-nc-sa    creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons org licenses by nc nd
cc0            creativecommons org publicdomain zero
public-domain  creativecommons org publicdomain mark
"""

# Phrases unique to a specific license's text or standard notice.
_LICENSE_TEXT_PATTERNS = r"""
mit            <granted> obtaining a copy
mit            shall be included in all copies or substantial portions of the software
ofl            <granted> obtaining a copy of the font
boost-1        <granted> or organization
apache-2       hereby grants to you a perpetual worldwide non exclusive no charge royalty free
apache-2       licensed to the apache software foundation asf under one or more
apache-1.1     this product includes software developed by the apache software foundation
bsd            redistribution and use in source and binary forms with or without modification
bsd-3          may be used to endorse or promote products derived from this software
bsd-4          all advertising materials mentioning features or use of this software
isc            for any purpose with or without fee is hereby granted provided that the above
bsd-0          for any purpose with or without fee is hereby granted the software is provided
zlib           the origin of this software must not be misrepresented
zlib           altered source versions must be plainly marked as such
ncsa           to deal with the software without restriction including without limitation
postgresql     for any purpose without fee and without a written agreement is hereby granted
openssl        developed by the openssl project for use in the openssl toolkit
gpl-2          gnu <gpl> as published by the free software foundation (either )?version 2
gpl-3          gnu <gpl> as published by the free software foundation (either )?version 3
lgpl-2         library <gpl> as published by the free software foundation (either )?version 2
lgpl-2.1       lesser <gpl> as published by the free software foundation (either )?version 2 1
lgpl-3         lesser <gpl> as published by the free software foundation (either )?version 3
agpl-3         affero <gpl> as published by the free software foundation (either )?version 3
gfdl           with no invariant sections no front cover texts and no back cover texts
mpl-2          this source code form is subject to the terms of the mozilla public <license>
mpl-2          if a copy of the mpl was not distributed with this file
unlicense      this is free and unencumbered software released into the public domain
cc0            has waived all copyright and related or (neighboring|neighbouring) rights
wtfpl          do what the \w+ you want to public <license>
beerware       you can buy me a beer in return
json           the software shall be used for good not evil
elastic-2      you may not provide the software to third parties as a hosted or managed service
commons-clause does not grant to you the right to sell the software
proprietary    (unauthorized|unauthorised) copying of this file via any medium is strictly
proprietary    no part of this (publication|book|document|work|website) may be reproduced
proprietary    may not be (copied|reproduced|redistributed) without (prior |express )?written
no-ai-training (may|must|shall) not be used (to train|for training) (any )?(ai|machine learning)
no-ai-training (reserved|reserves) (including )?(those |rights )?for text and data mining
"""

# Three literal phrases whose matches are always reported.
_BASE_PATTERNS = """
mit       under the mit license
apache-2  apache license version 2
cc-by-nc  cc by nc
"""

# License names. A versioned match contains the unversioned match and therefore suppresses it.
_NAME_PATTERNS = r"""
mit            (mit|expat) (style )?<license>
mit            <licensed> under (the )?mit
mit            <license> mit
mit            mit (licensed|licenced|lizenz)
mit            licencia mit
mit-0          mit no attribution( <license>)?
x11            x11 <license>
apache         apache (software )?<license>
apache-2       apache (software )?<license> <v>2( 0)?
apache-2       apache <v>2( 0)? (license|licence|licensed|lizenz)
apache-1.1     apache (software )?<license> <v>1 1
bsd            bsd (style )?(license|licence|licensed)
bsd-0          zero clause bsd( <license>)?
bsd-2          bsd 2 clause( <license>)?
bsd-2          (2 clause|two clause|simplified) bsd( <license>)?
bsd-3          bsd 3 clause( <license>)?
bsd-3          (3 clause|three clause) bsd( <license>)?
bsd-3          (new|revised|modified) bsd <license>
bsd-4          (4 clause|four clause|original) bsd <license>
isc            isc <license>
zlib           zlib (libpng )?<license>
boost-1        boost software <license>
ncsa           ncsa open source <license>
postgresql     postgresql <license>
openssl        openssl <license>
python-2       python software foundation <license>
php            php <license> <v>3
gpl            (gnu )?<gpl>
gpl-2          (gnu )?<gpl> (gpl )?<v>2
gpl-3          (gnu )?<gpl> (gpl )?<v>3
gpl-2          version 2 of the gnu <gpl>
gpl-3          version 3 of the gnu <gpl>
gpl            licence publique générale gnu
gpl            licencia pública general (de )?gnu
lgpl           (gnu )?(lesser|library) <gpl>
lgpl-2         (gnu )?(lesser|library) <gpl> (lgpl )?<v>2
lgpl-2.1       (gnu )?lesser <gpl> (lgpl )?<v>2 1
lgpl-3         (gnu )?lesser <gpl> (lgpl )?<v>3
agpl           (gnu )?affero <gpl>
agpl-3         (gnu )?affero <gpl> (agpl )?<v>3
gfdl           gnu free documentation <license>
mpl            mozilla public <license>
mpl-1.1        mozilla public <license> <v>1 1
mpl-2          mozilla public <license> <v>2
epl            eclipse public <license>
epl-1          eclipse public <license> <v>1
epl-2          eclipse public <license> <v>2
cpl-1          common public <license>
cddl           common development and distribution <license>
eupl           european union public <license>
cecill         cecill (b |c )?(free software )?<license>
osl            open software <license>
afl            academic free <license>
artistic       artistic <license> <v>1
artistic-2     artistic <license> <v>2
ms-pl          microsoft public <license>
ms-rl          microsoft reciprocal <license>
upl            universal permissive <license>
lppl           latex project public <license>
ofl            (sil )?open font <license>
unlicense      the unlicense
busl-1.1       business source <license>
sspl-1         server side public <license>
elastic-2      elastic <license> <v>2
polyform       polyform (noncommercial|shield|strict|perimeter|small business) <license>
commons-clause commons clause <license> condition
openrail       (creativeml|bigscience|bigcode) (openrail|open rail|rail)
odbl           open database <license>
odc-by         open data commons attribution <license>
pddl           public domain dedication and <license>
cdla           community data <license> agreement
ogl            open government <license>
cc-by          <cc> attribution
cc-by-sa       <cc> attribution <sa>
cc-by-nd       <cc> attribution <nd>
cc-by-nc       <cc> attribution <nc>
cc-by-nc-sa    <cc> attribution <nc> <sa>
cc-by-nc-nd    <cc> attribution <nc> <nd>
cc-by          <cc> (namensnennung|atribución|reconocimiento|paternité)
cc-by-sa       <cc> namensnennung weitergabe unter gleichen bedingungen
cc-by-sa       <cc> attribution partage dans les mêmes conditions
cc-by-sa       <cc> (atribución|reconocimiento) (compartirigual|compartir igual)
cc-by-nc       <cc> namensnennung (nicht kommerziell|nichtkommerziell)
cc-by-nc       <cc> attribution pas (d utilisation|d’utilisation) commerciale
cc-by-nc       <cc> (atribución|reconocimiento) (nocomercial|no comercial)
cc-by          cc by [1-4] [05]
cc-by          <licensed> under (a |the )?cc by( <license>)?(?! (nc|nd|sa) )
cc-by-sa       cc by sa
cc-by-nd       cc by nd
cc-by-nc-sa    cc by nc sa
cc-by-nc-nd    cc by nc nd
cc0            <cc> (zero|cc0)
cc0            cc0( 1 0)?( universal)? public domain dedication
public-domain  (released|dedicated|placed) (in|into|to) the public domain
public-domain  this (work|file|code|text|image|document) is in the public domain
reserved       all rights reserved
reserved       alle rechte vorbehalten
reserved       tous droits réservés
reserved       todos los derechos reservados
reserved       todos os direitos reservados
reserved       tutti i diritti riservati
proprietary    proprietary and confidential
proprietary    confidential and proprietary
"""

# Abbreviations and incidental mentions, which may refer to a different work.
_MENTION_PATTERNS = r"""
apache-2       apache 2 0
gpl            gnu gpl
gpl            under the gpl
gpl-2          (gnu |under the )?gpl <v>2
gpl-3          (gnu |under the )?gpl <v>3
gpl-2          (gplv2|gpl2)
gpl-3          (gplv3|gpl3)
lgpl           lgpl
lgpl-2.1       lgpl <v>2 1
lgpl-2.1       (lgplv2|lgpl2) 1
lgpl-3         lgpl <v>3
lgpl-3         (lgplv3|lgpl3)
agpl           agpl
agpl-3         agpl <v>3
agpl-3         (agplv3|agpl3)
gfdl           gfdl
mpl-2          mpl <v>2 0
epl-2          epl <v>2 0
eupl           eupl
cddl           cddl
odbl           odbl
wtfpl          wtfpl
cc0            cc0
cc             <cc>
public-domain  public domain
public-domain  gemeinfrei
non-commercial for (personal (and |or )?)?<nc> (use|purposes) only
non-commercial for (research|academic|educational) (use|purposes) only
copyright      copyright (c |© )?(19|20)\d\d
copyright      © (19|20)\d\d
"""

RULES = [
    *_parse_rules(5, 0.0, _NEGATION_PATTERNS),
    *_parse_rules(4, 1.0, _SPDX_TAG_PATTERNS),
    *_parse_rules(3, 0.95, _LICENSE_TEXT_PATTERNS),
    *_parse_rules(2, 0.9, _BASE_PATTERNS, base=True),
    *_parse_rules(2, 0.8, _NAME_PATTERNS),
    *_parse_rules(1, 0.5, _MENTION_PATTERNS),
]
