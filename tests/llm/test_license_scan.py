import re
from collections import Counter

from facetrail.llm.license_scan import NOTICES, PHRASES, scan
from tests.llm.corpora import frame, rows


def brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(starts), min((i for i, _ in starts), default=None), max((i for i, _ in starts), default=None),
            ",".join(sorted({l for _, l in starts})))


def test_phrases_match_brute_force(spark):
    texts = ["CC-BY, cc by cc by", "All rights\nreserved. all rights reserve d", "GNU General Public License v2; cc été by",
             "general public general public license", "general public public license", "cc", "b cc by" * 3, "rights reserved all rights"]
    data = rows() + [(500 + i, t, None, None, 1, "", 1) for i, t in enumerate(texts)] + [(900, "x cc by " * 5000, None, None, 1, "", 1)]
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan(frame(spark, data)).collect())
    assert got == Counter((r[0], *brute_force(r[1])) for r in data)


def test_notices_are_found_with_a_word_changed_or_missing(spark):
    data = []
    for i, (notice, label) in enumerate(NOTICES.items()):
        words = notice.split()
        data += [(10 * i, "intro text " + notice.upper() + " and more", label, None, 1, "", 1),
                 (10 * i + 2, " ".join(reversed(words)), "", None, 1, "", 1), (10 * i + 3, " ".join(words[:3]), "", None, 1, "", 1)]
        if len(words) > 10:
            data.append((10 * i + 1, " ".join(words[:5] + words[6:]), label, None, 1, "", 1))
    labels = {r.doc_id: r.labels for r in scan(frame(spark, data)).collect()}
    assert labels == {r[0]: r[2] for r in data}


def test_short_declarations_are_found(spark):
    texts = {"Released under the MIT License.": "mit", "Licensed under the Apache License 2.0": "apache-2.0",
             "Licensed under the Apache Licence, Version 2.0.": "apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
             "Distributed under the GPLv3": "gpl", "Under a Creative Commons license": "creative-commons",
             "Mozilla Public License 2.0": "mpl", "ISC License": "isc", "This is under the Unlicense.": "unlicense",
             "A license to met the apache of version 2": "", "Released under MIT.": "mit", "It is distributed under the GPL": "gpl",
             "A study under MIT professors": "", "The GPL of Lyon": "", "under ISC rules": ""}
    data = [(i, "some text\n" + t, None, None, 1, "", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in scan(frame(spark, data)).collect()}
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())
    assert got[0].score == 1 and got[0].n_base == 0 and got[0].base_labels == ""


def test_repeated_or_shuffled_parts_are_no_notice(spark):
    whole = "permission is hereby granted free of charge to any person obtaining a copy"
    texts = {"free of charge " * 5: "", "free of charge " * 5000: "", "free of charge " * 5 + whole: "mit", (whole + " ") * 2: "mit",
             "obtaining a copy to any person free of charge permission is hereby granted": "",
             whole.replace("free", "entirely free"): "mit"}
    data = [(i, t, None, None, 1, "", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r.labels for r in scan(frame(spark, data)).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_empty_table(spark):
    assert scan(frame(spark, [])).collect() == []
