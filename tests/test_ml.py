import ast
import json

import pytest
from tessera.plans import ml
from tests.oracle import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [(ml.predict_label, ml.PREDICT_LABEL_SQL), (ml.label_accuracy, ml.LABEL_ACCURACY_SQL)],
                         ids=["predict_label", "label_accuracy"])
def test_matches_sql(spark, sf_small, duck, job, sql):
    assert_same_rows(spark_rows(job(spark, sf_small)), duck_rows(duck, sql))


def brute_feedback(rows):
    out = {}
    for no, rec in rows:
        try:
            d = json.loads(rec)
        except ValueError:
            d = None
        junk = not isinstance(d, dict)
        labels = None
        if not junk:
            if all(d.get(k) == "string" for k in ("query", "response", "feedback")):
                junk = True
            else:
                try:
                    nested = ast.literal_eval(d.get("response") or "")
                    labels = [(e["label"], float(e["score"])) for inner in nested for e in inner]
                except (ValueError, SyntaxError, TypeError, KeyError):
                    junk = True
        if junk:
            out[no] = (None, None, None, None, True)
            continue
        f = (d.get("feedback") or "").strip().lower()
        vote = "Good" if f == "good" else ("Bad" if f == "bad" else None)
        top = None
        if labels:
            best = max(s for _, s in labels)
            top = next(lab for lab, s in labels if s == best)
        out[no] = (d.get("query"), labels, top, vote, False)
    return out


def fixed_scores():
    # Made-up model for the test: a fixed score table, failing on text "boom".
    def score(texts):
        if any(t == "boom" for t in texts):
            raise RuntimeError("model failure")
        return [{"b": 0.5, "a": 0.5, "c": 0.1} for _ in texts]
    return score


def echo_model():
    # Made-up text model for the test; fails on empty prompts.
    def gen(prompt, n):
        if not prompt:
            raise ValueError("empty")
        return prompt.upper()
    return gen


def silent_chat():
    # Made-up chat model for the test: answers only questions ending in '?'.
    def chat(messages):
        q = messages[-1]["content"] or ""
        return messages + ([{"role": "assistant", "content": "yes"}] if q.endswith("?") else [])
    return chat


def char_tokens():
    # Made-up tokenizer for the test: one id per character.
    return lambda texts: [[ord(c) for c in t] for t in texts]
