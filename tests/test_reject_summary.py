"""The reject summary counts exactly the non-accepted outcomes of the checked appends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from remitflow.plans import runs


def test_summary_counts_append_outcomes(spark, sf_mid, scratch_dir):
    want_rejects, want_files = Counter(), defaultdict(set)
    for kind, job in (("payments", runs.append_payments_checked), ("refunds", runs.append_refunds_checked)):
        for r in job(spark, sf_mid, os.path.join(scratch_dir, kind)).collect():
            if r.outcome != "accepted":
                want_rejects[(kind, r.outcome)] += 1
                want_files[(kind, r.outcome)].add(r.path)
    for r in runs.append_notices_checked(spark, sf_mid, os.path.join(scratch_dir, "notices")).collect():
        if r.outcome != "accepted":
            want_rejects[("notice", r.outcome)] += 1
            want_files[("notice", r.outcome)].add(r.path)
    got = {(r.kind, r.reason): (r.rejects, r.files)
           for r in runs.reject_reasons_summary(spark, sf_mid, os.path.join(scratch_dir, "summary")).collect()}
    assert got == {k: (n, len(want_files[k])) for k, n in want_rejects.items()}
