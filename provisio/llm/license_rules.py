"""Signature rules for licence notices.

Every licence has hand-written patterns for its names over normalised words (lower case, one blank between words,
punctuation gone): in full, in short, and without a version.  A licence with a registered identifier also has rules for
its tag and for its pages on licence sites.  The mentions stand first: plain phrases that are reported wherever they occur.
"""

from __future__ import annotations

#: Phrases that always count, with their labels and the word that must be in a text for a match.
MENTIONS = (
    ("gpl", "gnu general public license", "gnu"),
    ("apache", "apache license", "apache"),
    ("cc-by", "cc by", "cc"),
    ("mit", "mit license", "license"),
)
VERSION = "(?:as published by the free software foundation )?(?:either )?(?:v ?|version )?"
#: Label, required word, pattern of the name.
LICENSES = (
    ("mit", "mit", "(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit(?! license)"),
    ("mit", "mit", "mit (?:licensed|expat license)"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public license {VERSION}3"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl-1.0", "gpl", f"(?:gnu )?gpl {VERSION}1(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {VERSION}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2(?: 0)?"),
    ("gpl-2.0", "gpl2", "(?:gnu )?gpl2"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {VERSION}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3(?: 0)?"),
    ("gpl-3.0", "gpl3", "(?:gnu )?gpl3"),
    ("lgpl", "gnu", "gnu (?:library|lesser) general public license"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl {VERSION}2(?: 0)?(?! 1)"),
    ("lgpl-2.0", "lgplv2", "(?:gnu )?lgplv2(?: 0)?(?! 1)"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3(?: 0)?"),
    ("gpl-1.0", "gnu", f"gnu general public license {VERSION}1"),
    ("gpl-2.0", "gnu", f"gnu general public license {VERSION}2"),
    ("gpl-3.0", "gnu", f"gnu general public license {VERSION}3"),
    ("lgpl-2.0", "gnu", f"gnu (?:library|lesser) general public license {VERSION}2(?: 0)?(?! 1)"),
    ("lgpl-2.1", "gnu", f"gnu lesser general public license {VERSION}2 1"),
    ("lgpl-3.0", "gnu", f"gnu lesser general public license {VERSION}3"),
    ("gfdl-1.3", "gnu", f"gnu free documentation license(?: {VERSION}1 [123])?"),
    ("apache-1.1", "apache", f"apache (?:software )?license {VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?license {VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {VERSION}2 0"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-any", "creative", "creative commons attribution(?: (?:sharealike|share alike|noncommercial|non commercial|noderivatives|no derivatives))*(?: [1234] [05])?"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit-grant", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsd-any", "bsd", "bsd license"),
    ("bsd-terms", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)(?: license)?"),
    ("isc", "isc", "isc license"),
    ("mpl", "mozilla", "mozilla public license"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2(?: 0)?"),
    ("mpl-2.0", "mplv2", "mplv2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public license {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public license {VERSION}2(?: 0)?"),
    ("epl", "eclipse", "eclipse public license"),
    ("epl-1.0", "eclipse", f"eclipse public license {VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public license {VERSION}2(?: 0)?"),
    ("edl-1.0", "eclipse", "eclipse distribution license"),
    ("cddl-1.0", "distribution", "common development and distribution license"),
    ("cpl-1.0", "public", "common public license"),
    ("eupl-1.1", "union", f"european union public licen[cs]e {VERSION}1 1"),
    ("eupl-1.2", "union", f"european union public licen[cs]e(?: {VERSION}1 2)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("public-domain", "domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("bsl-1.0", "boost", "boost software license"),
    ("busl-1.1", "business", "business source license"),
    ("sspl-1.0", "side", "server side public license"),
    ("elastic-2.0", "elastic", "elastic license"),
    ("artistic-1.0", "artistic", f"artistic license {VERSION}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic license(?: {VERSION}2(?: 0)?)?"),
    ("psf-2.0", "python", "(?:python software foundation|psf) license"),
    ("python-2.0", "python", "python license"),
    ("php-3.01", "php", "php license"),
    ("ruby", "ruby", "ruby license"),
    ("ofl-1.1", "font", "(?:sil )?open font license"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license"),
    ("odc-by-1.0", "commons", "open data commons attribution license"),
    ("pddl-1.0", "domain", "public domain dedication and license"),
    ("openssl", "openssl", "openssl license"),
    ("w3c", "w3c", "w3c software (?:notice and )?license"),
    ("x11", "x11", "x11 license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("osl-3.0", "open", "open software license"),
    ("afl-3.0", "academic", "academic free license"),
    ("upl-1.0", "universal", "universal permissive license"),
    ("ecl-2.0", "educational", "educational community license"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("vim", "vim", "vim license"),
    ("json", "json", "json license"),
    ("blueoak-1.0.0", "oak", "blue oak model license"),
    ("mulan-2.0", "mulan", "mulan (?:permissive software|psl) license"),
    ("cecill-2.1", "cecill", "cecill(?: [abc])?(?: license)?"),
    ("ogl-uk-3.0", "government", "open government licen[cs]e"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
)
#: Labels that are no registered identifiers, so no tag or page has them.
UNREGISTERED = frozenset("""agpl gpl lgpl mpl epl cc-by-sa cc-by-nd cc-by-nc cc-by-nc-sa cc-by-nc-nd cc-by-any mit-grant bsd-any
bsd-terms edl-1.0 public-domain all-rights-reserved""".split())
#: Identifiers that differ from the label.
REGISTERED_AS = {"mulan-2.0": "mulanpsl-2.0"}
#: Label, required word, pattern of a page that is not named by the identifier.
PAGES = (
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
)


def signature_rules() -> list[dict]:
    """Rules in order of priority: ``rank`` 0 for mentions (never suppressed), then tags, names and pages."""
    def rule(label: str, keyword: str, pattern: str, rank: int, weight: float) -> dict:
        return {"label": label, "keyword": keyword, "pattern": pattern, "rank": rank, "weight": weight}

    rules = [rule(label, word, phrase, 0, 0.7) for label, phrase, word in MENTIONS]
    for label, word, name in LICENSES:
        rules.append(rule(label, word, f"(?:(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?)?{name}", 2, 0.9))
    for label in dict.fromkeys(label for label, _, _ in LICENSES if label not in UNREGISTERED):
        words = REGISTERED_AS.get(label, label).replace("-", " ").replace(".", " ")
        rules += [
            rule(label, "spdx", f"spdx license identifier {words}(?: only| or later)?", 1, 1.0),
            rule(label, "spdx", f"(?<=spdx license identifier [a-z0-9 ]{{1,80}} (?:or|and) ){words}(?: only| or later)?", 1, 1.0),
            rule(label, "opensource", f"opensource org licenses? {words}", 3, 0.8),
            rule(label, "licenses", f"(?:spdx org|choosealicense com|gnu org) licenses {words}", 3, 0.8),
        ]
        if words.startswith("cc by "):
            rules.append(rule(label, "creativecommons", f"creativecommons org licenses {words[3:]}", 3, 0.8))
    return rules + [rule(label, word, page, 3, 0.8) for label, word, page in PAGES]
