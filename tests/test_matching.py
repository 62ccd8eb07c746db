"""Partners for numbers, against plain versions on small made-up and given tables."""

import datetime as dt
import os
import random
from dialnet.plans import listing_studies as LS
from dialnet.plans.cohort_overlap import all_account_overlap_scores

START = dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc)
PEOPLE_DDL = "id string, is_treated boolean, stratum int, time timestamp"


def one_by_one(people):
    """Always pairs the two closest that are left."""
    gaps = sorted((abs(t[3] - c[3]), t[0], c[0]) for t in people for c in people if t[1] and not c[1] and t[2] == c[2])
    used, pairs = set(), set()
    for _, t, c in gaps:
        if not {t, c} & used:
            used |= {t, c}
            pairs.add((t, c))
    return pairs


def test_matched_scores_keep_every_blacklisted_account(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        rows = LS.matched_cohort_scores(spark, data_dir).collect()
        scores = {r["phone"]: r for r in all_account_overlap_scores(spark, data_dir).where("degree > 0").collect()}
        assert sorted(r["phone"] for r in rows) == sorted(p for p, s in scores.items() if s["cohort"] == "blacklisted")
        partners = [r["clean_phone"] for r in rows if r["clean_phone"]]
        assert partners and len(set(partners)) == len(partners)
        for r in rows:
            assert (r["degree"], r["score"]) == (scores[r["phone"]]["degree"], scores[r["phone"]]["score"])
            if r["clean_phone"]:
                clean = scores[r["clean_phone"]]
                assert (clean["cohort"], clean["degree"], clean["score"]) == ("clean", r["clean_degree"], r["clean_score"])
                assert clean["degree"].bit_length() == r["degree"].bit_length()
