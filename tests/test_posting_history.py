"""Versions of job postings against a walk over the captures in plain Python."""

import datetime as dt
import random
from collections import defaultdict

from made_up_tables import write_tables

from crawlkit.plans import merges

DAY = dt.datetime(2024, 1, 1)


def test_posting_history_with_a_hot_posting(spark, scratch):
    rng = random.Random(5)
    captures, seen = [], defaultdict(list)
    for i in range(400):
        job, status = rng.choice([7] * 6 + [1, 2, 3, None]), rng.choice([200] * 6 + [404, 500, None])
        title, salary, at = rng.choice(["cook", "cook", "chef", None]), rng.choice(["9k-12k", "9k-12k", None]), DAY + dt.timedelta(seconds=rng.randint(0, 300))
        body = "<html>" + (f'<div class="job-name"><span>{title}</span></div>' if title else "") + (f'<i class="salary">{salary}</i>' if salary else "") + "</html>"
        captures.append((i, f"https://hire.example.org/jobs/{job or 'all'}.html", None, "job", status, body if status == 200 else None, at))
        if job and (status == 404 or status == 200 and title):
            seen[job].append((at, i, (title, salary) if status == 200 else None))
    want = set()
    for job, states in seen.items():
        versions, last = [], None
        for at, _, state in sorted(states, key=lambda s: s[:2]):
            if state != last:
                if last:
                    versions[-1][1] = at
                if state:
                    versions.append([at, None, 0, *state])
            if state:
                versions[-1][2] += 1
            last = state
        want |= {(job, i, *v) for i, v in enumerate(versions, 1)}
    rng.shuffle(captures)
    write_tables(spark, scratch, captures=captures + captures[:50])
    got = merges.job_posting_history(spark, scratch).collect()
    assert len(want) > 50 and {(r.job_id, r.version, r.valid_from, r.valid_to, r.captures, r.title, r.salary) for r in got} == want


def test_posting_history_of_the_given_captures(spark, sf001):
    history = merges.job_posting_history(spark, sf001).collect()
    assert history and len({(r.job_id, r.version) for r in history}) == len(history)
    assert all(r.title is not None and r.captures > 0 and (r.valid_to is None or r.valid_from <= r.valid_to) for r in history)
