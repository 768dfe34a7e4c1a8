import html
import re
import unicodedata

import regex

from tessera.functions.porter import stem
from tessera.functions.text import ENGLISH_STOP_WORDS, STANDARD_TOKEN, fold_ascii_str
from tessera.plans import pages, recipes as rp

# Examples from the 1980 description of the algorithm.
PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file",
    "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
    "valenci": "valenc", "digitizer": "digit", "conformabli": "conform", "radicalli": "radic",
    "differentli": "differ", "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam",
    "predication": "predic", "operator": "oper", "feudalism": "feudal", "decisiveness": "decis",
    "hopefulness": "hope", "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
    "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "enjoy": "enjoi", "enjoys": "enjoi", "enjoying": "enjoi", "working": "work", "worked": "work",
}


def test_porter_examples():
    for word, want in PORTER_EXAMPLES.items():
        assert stem(word) == want, word


def _rules(lines):
    pairs = {}
    for no, line in sorted(lines):
        s = line.strip()
        if not s or s.startswith("#"):
            continue
        parts = s.split("=>")
        if len(parts) > 2:
            continue
        if len(parts) == 2:
            lhs = [t.strip().lower() for t in parts[0].split(",")]
            rhs = [t.strip().lower() for t in parts[1].split(",")]
            rep = True
        else:
            lhs = rhs = [t.strip().lower() for t in s.split(",")]
            rep = False
        if "" in lhs or "" in rhs:
            continue
        for a in lhs:
            for b in rhs:
                old = pairs.get((a, b))
                pairs[(a, b)] = (rep or (old[0] if old else False), min(no, old[1]) if old else no)
    return pairs


def test_synonym_rule_table(spark, sf_small, duck):
    lines = duck.execute("SELECT line_no, line FROM synonym_rules").fetchall()
    want = _rules(lines)
    got = {(r["term"], r["synonym"]): (r["replace"], r["line_no"]) for r in rp.synonym_rule_table(spark, sf_small).collect()}
    assert got == want


def test_synonym_rules_odd_lines(spark):
    # Made-up rule lines for the test, including malformed ones.
    rows = [(1, " # comment"), (2, "   "), (3, "A => B , c"), (4, "x, y"), (5, "=> z"), (6, "p =>"),
            (7, "a => b"), (8, "m => n => o"), (9, "q,,r")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    from tessera.operators.analysis import synonym_rules
    got = {(r["term"], r["synonym"]): (r["replace"], r["line_no"]) for r in synonym_rules(df).collect()}
    assert got == _rules(rows)
    assert got[("a", "b")] == (True, 3)


def _tokens(s):
    return [t.lower() for t in regex.findall(STANDARD_TOKEN, s)] if s else []


def test_synonym_expanded_and_stemmed_tokens(spark, sf_small, duck):
    pairs = _rules(duck.execute("SELECT line_no, line FROM synonym_rules").fetchall())
    by_term = {}
    for (a, b) in pairs:
        by_term.setdefault(a, set()).add(b)
    want = set()
    for rid, title in duck.execute("SELECT recipe_id, title FROM recipes").fetchall():
        for pos, tok in enumerate(_tokens(title)):
            for out in by_term.get(tok, {tok}):
                want.add((rid, pos, out))
    got = {tuple(r) for r in rp.synonym_expanded_tokens(spark, sf_small).collect()}
    assert got == want
    stemmed = {(r, p, stem(t) if re.fullmatch("[a-z]+", t) else t) for r, p, t in want}
    assert {tuple(r) for r in rp.stemmed_tokens(spark, sf_small).collect()} == stemmed


def _page_terms(doc):
    s = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ", doc)
    s = re.sub(r"(?s)<!--.*?-->", " ", s)
    s = re.sub(r"<[^>]*>", " ", s)
    s = re.sub(r"&#([0-9]{1,7});", lambda m: chr(int(m.group(1))), s)
    s = re.sub(r"&#[xX]([0-9a-fA-F]{1,6});", lambda m: chr(int(m.group(1), 16)), s)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                    ("&nbsp;", " "), ("&amp;", "&")):
        s = s.replace(ent, ch)
    out = []
    for pos, tok in enumerate(regex.findall(STANDARD_TOKEN, s)):
        t = tok.lower()
        if t in ENGLISH_STOP_WORDS:
            continue
        out.append((pos, fold_ascii_str(t)))
    return out


def test_page_text_tokens(spark, sf_small, duck):
    want = set()
    for pid, doc in duck.execute("SELECT page_id, html FROM pages").fetchall():
        for pos, term in _page_terms(doc or ""):
            want.add((pid, pos, term))
    got = {tuple(r) for r in pages.page_text_tokens(spark, sf_small).collect()}
    assert got == want


def test_strip_html_odd_markup(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import strip_html
    # Made-up markup for the test.
    doc = "<p>caf&#233; &amp;lt; <script>var x='<b>';</script>a&#x41;b&nbsp;c<!-- gone --><style>p{}</style>d</p>"
    got = spark.createDataFrame([(doc,)], "h string").select(strip_html(F.col("h"))).first()[0]
    assert got.split() == "café &lt; aAb c d".split()
    assert unicodedata.normalize("NFC", got) == got
    assert html.unescape("&lt;") == "<"
