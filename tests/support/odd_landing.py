"""Generate a small landing dataset full of edge cases. All data is synthetic, including the malformed text.

Values are sampled from short lists to produce duplicate keys, tied timestamps and most combinations of edge cases.
"""

from __future__ import annotations

import json
from random import Random

from tests.support.feeds import (
    timestamp_at,
    detail_body,
    pr_url,
    repo,
    fake_sha,
    workflow,
)

ACTIONS = "ovrinq/fetch ovrinq/labels Ovrinq/Fetch acme/cache acme/set.up acme/lint zed/a_b zed/c".split()
REPOS = [
    *ACTIONS[3:],
    *(
        "big/mono",
        "quenlov/locked",
        "quenlov/mirror",
        "a_b/c",
        "a/b_c",
        "A/b_c",
        "slashless",
        "é/ü",
    ),
    *(f"team{i % 3}/app{i}" for i in range(14)),
]
TAGS = [
    "v1",
    "v2",
    "v3",
    "v03",
    "v1.0.0",
    "1.0.0",
    "v1.2.0",
    "v1.10.0",
    "1.10.0",
    "v2.0.0",
    "v2.0.1",
    "v3.1",
    "v4.0.1",
]
EDGE_CASE_VERSIONS = [
    "main",
    "V1",
    "vv2",
    "v2-beta",
    "v2.1-beta",
    "v",
    "v1_0",
    "v1.1.0",
    "v" + "9" * 20,
    "v1@x",
    "v1,v2",
]
PATHS = [
    f".github/workflows/{name}" for name in ("ci.yml", "_b.yaml", ".c.yml", "ü x.yml")
] + ["deep/er/d.yml"]
TITLES = [
    *(
        "Bump acme/cache",
        "  BUMP x",
        "version bump \t",
        "chore(deps): update ci",
        "Pin by hash",
        "Use commit SHA",
    ),
    *(
        "Fix mapping in shared job",
        "pin to exact",
        "Tidy",
        "Tidy more",
        "Docs",
        "İŞ",
        "",
        None,
    ),
]
BROKEN_FILES = [
    *(
        None,
        "",
        "# uses: acme/cache@v1\n",
        "- uses: acme/cache@v1\n",
        "jobs: [uses: acme/cache@v1]\n",
        "jobs: {}\n",
    ),
    *(
        "jobs:\n\tx: 1\n",
        workflow("acme/cache@v1") + "---\na: 1\n",
        "a: !odd 1\n" + workflow("acme/cache@v1"),
    ),
]
# YAML syntax variants for a step: {0} and {1} are `uses` values, and {2} is a suffix that makes anchors unique.
STEP_TEMPLATES = [
    *["- uses: {0}"] * 8,
    *(
        "- uses: '{0}'",
        '- uses: "{0}"  # v1',
        "- uses:  {0} #v2.0.0 later",
        "- uses:\n          {0}",
        "# - uses: {0}",
    ),
    *(
        '- {{name: "🚀 é", uses: "{0}"}}',
        "- uses: {0}\n        uses: {1}",
        "- run: |\n          echo uses: {0}",
    ),
    *(
        "- uses: &a{2} {0}\n      - uses: *a{2}",
        "- &s{2}\n        uses: {0}\n      - <<: *s{2}\n        name: again",
    ),
    *(
        "- <<: {{uses: '{0}'}}\n        uses: {1}",
        "- uses: >-\n          {0}",
        "- uses: 3",
        "- uses:",
        "- just text",
    ),
]


def generate_feeds(seed: int) -> dict[str, list[tuple]]:
    gen = _RandomFeedGenerator(seed)
    at_least_once_feeds = {
        "repo_search_pages": [
            (0, timestamp_at(0), 9, 1, [repo(name) for name in REPOS[1:]]),
            *gen.rows(gen.search_page, 9),
        ],
        "marketplace_pages": [
            (0, timestamp_at(0), 1, [(a, a) for a in ACTIONS[:-1]]),
            *gen.rows(gen.marketplace_page, 4),
        ],
        "marketplace_details": gen.rows(gen.detail, 70),
        "tag_responses": gen.rows(gen.tag_response, 60),
        "repo_files": [
            (name, *file)
            for name in REPOS[:-2]
            for file in dict(gen.checkout()).items()
        ],
        "repo_snapshots": gen.rows(gen.snapshot, 36),
        "pull_requests": gen.rows(gen.sighting, 70),
        "pull_request_files": gen.rows(gen.pr_file, 90),
        "pr_status_checks": gen.rows(gen.check, 120),
    }
    exactly_once_feeds = {
        "pr_records": gen.rows(gen.record, 26),
        "tracker_lines": gen.rows(gen.tracker_line, 50),
        "pr_exclusions": [
            (REPOS[-4], None),
            (REPOS[-5], "declined"),
            ("gone/away", "created"),
        ],
    }
    return {
        feed: gen.redelivered(rows) for feed, rows in at_least_once_feeds.items()
    } | exactly_once_feeds


class _RandomFeedGenerator(Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def rows(self, factory, count: int) -> list[tuple]:
        return [factory(row_id) for row_id in range(1, count + 1)]

    def redelivered(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))

    def time(self):
        return timestamp_at(self.one(1, 1.0000001, 23.9, 24, 100, 500, 744, 745, 1000))

    def search_page(self, row_id: int) -> tuple:
        timestamps = [
            "2025-08-19T02:00:00+02:00",
            "2025-08-18T23:59:59Z",
            "2026-02-30T10:00:00Z",
            "2026-01-01",
            "never",
        ]
        timestamps += [
            "2026-01-01T24:00:00Z",
            "2026-01-01T00:00:00Z\n",
            "2026-01-01T00:00:00.5Z",
        ]
        overrides = [{field: None} for field in repo("")] + [
            {"pushed_at": timestamp} for timestamp in timestamps
        ]
        overrides += [
            {"stargazers_count": 0},
            {"archived": True},
            {"fork": True},
            *[{"default_branch": "trunk"}] * 9,
        ]

        def make_item() -> dict:
            return repo(
                self.choice(REPOS), stargazers_count=self.randint(1, 4)
            ) | self.choice(overrides)

        items = self.some(make_item, 12)
        return (
            row_id,
            self.time(),
            9,
            1,
            self.one(items, items, items, [None, *items], None),
        )

    def marketplace_page(self, row_id: int) -> tuple:
        results = self.some(
            lambda: (
                self.one("One", "one", "Two", None),
                self.one(*ACTIONS[:4], "lost", None),
            ),
            6,
        )
        return row_id, self.time(), 1, self.one(results, [*results, None], None)

    def detail(self, row_id: int) -> tuple:
        action = self.choice(ACTIONS)
        release = self.one(
            *["v4.0.1", "3.1", "v2", "v03.0", "v10"] * 3,
            "v5.0-beta",
            "v" + "9" * 20,
            4,
            None,
        )
        release = "nightly" if action in ("Ovrinq/Fetch", "acme/lint") else release
        body = detail_body(action, release, self.one(5, 5, 7, 0, -1))
        malformed = [
            None,
            "<html>",
            body[:-9],
            body + " x",
            f"[{body}]",
            body.replace('"', "'"),
        ]
        malformed += ['{"error": null, ' + body[1:]]
        malformed += [
            detail_body(action, release, stars)
            for stars in ("7", 7.5, 2**31, True, None)
        ]
        malformed += [
            body.replace('"owner"', '"own"'),
            body.replace('"name": ', '"name": 7, "was": '),
            '{"payload": 1}',
        ]
        return (
            row_id,
            self.time(),
            action,
            self.one(
                body, json.dumps(json.loads(body), indent=1), self.choice(malformed)
            ),
        )

    def tag_response(self, row_id: int) -> tuple:
        action = self.one(*ACTIONS[:6], "not/listed")
        if self.random() < 0.25:
            target = self.one(
                (self.commit(), "commit"), (self.commit(), "tag"), ("", "commit"), None
            )
            return (
                row_id,
                self.time(),
                action,
                None,
                None,
                (self.one(*TAGS[:3], "nope", None), target),
            )
        tags = self.some(
            lambda: (
                self.one(*TAGS, "", None),
                self.one(*[(self.commit(),)] * 6, ("",), None),
            ),
            12,
        )
        full_page = tags + [None] * 99
        return (
            row_id,
            self.time(),
            action,
            self.one(1, 1, 2, 4, 0),
            self.one(tags, tags, full_page, None),
            None,
        )

    def commit(self) -> str:
        return self.one(
            fake_sha(1), fake_sha(2), fake_sha(3), fake_sha(3).upper(), fake_sha(4)
        )

    def uses(self) -> str:
        action = self.one(*ACTIONS, ACTIONS[0], ACTIONS[0], "ACME/cache", "no/such")
        callee_path = self.choice(PATHS[:3])
        version = self.one(
            *TAGS,
            *TAGS[:2],
            self.choice(EDGE_CASE_VERSIONS),
            self.commit(),
            self.commit(),
            fake_sha(9),
        )
        edge_cases = [
            f"{action}/sub@{version}",
            f"./{callee_path}",
            f"{self.choice(REPOS)}/{callee_path}@v1",
            f"{action}/@v1",
        ]
        edge_cases += [
            f"{self.choice(REPOS)}/{callee_path}@main",
            self.one("docker://img@sha256:1", f"{action}x", f"{action}@"),
        ]
        return self.one(*[f"{action}@{version}"] * 14, *edge_cases)

    def steps(self, max_count: int) -> str:
        steps = self.some(
            lambda: self.choice(STEP_TEMPLATES).format(
                self.uses(), self.uses(), self.getrandbits(40)
            ),
            max_count,
        )
        return "".join(f"      {step}\n" for step in steps)

    def workflow(self) -> str:
        call_job = f"  call:\n    uses: {self.uses()}\n"
        flow_style_job = f"  flow:\n    steps: [{{uses: '{self.uses()}'}}, {{uses: '{self.uses()}'}}] # v2\n"
        text = f"jobs:\n{self.one('', call_job)}  build:\n    steps:\n{self.steps(9)}{self.one('', '', flow_style_job, call_job)}"
        as_json = json.dumps(
            {"jobs": {"all": {"steps": self.some(lambda: {"uses": self.uses()}, 4)}}}
        )
        with_bom = "\N{BYTE ORDER MARK}" + self.one(text, as_json)
        edge_cases = [
            text.replace("\n", "\r\n"),
            text.rstrip(),
            as_json,
            with_bom,
            self.choice(BROKEN_FILES),
        ]
        return self.one(*[text] * 6, *edge_cases)

    def checkout(self) -> list[tuple]:
        bot_configs = [
            "updates:\n  - ecosystem: 'actions'\n",
            "updates:\n  - ecosystem: pip # actions\n",
            "updates: [",
            None,
        ]
        template_paths = [
            ".github/pull_request_template.md",
            ".github/PULL_REQUEST_TEMPLATE.md",
            "pull_request_template.md",
        ]
        manifest = f"runs:\n    steps:\n{self.steps(4)}"
        return [
            *self.some(
                lambda: (self.one(*PATHS, PATHS[0], "shout.YML"), self.workflow()), 7
            ),
            *self.some(
                lambda: (
                    self.one(
                        "action.yml", "action.yaml", "sub/action.yml", "myaction.yml"
                    ),
                    manifest,
                ),
                2,
            ),
            *self.some(lambda: (".github/updates.yml", self.choice(bot_configs)), 1),
            *self.some(
                lambda: (
                    self.choice(template_paths),
                    self.one("## Summary\n", "Thanks!", "", None),
                ),
                2,
            ),
        ]

    def snapshot(self, row_id: int) -> tuple:
        recurring_file = (
            PATHS[0],
            workflow(*self.some(lambda: f"{ACTIONS[0]}@{self.choice(TAGS[:2])}", 3)),
        )
        files = self.one(
            *[
                [
                    *self.checkout(),
                    recurring_file,
                    None,
                    (None, workflow("acme/cache@v1")),
                ]
            ]
            * 5,
            [],
        )
        return row_id, self.time(), self.one(*REPOS[4:8], REPOS[5], REPOS[-4]), files

    def sighting(self, row_id: int) -> tuple:
        name = self.choice(REPOS)
        pr_number = self.randint(1, 2)
        state = self.one("open", "open", "open", "closed")
        author = self.one(*["dev"] * 8, "audit-bot", None)
        return (
            row_id,
            self.time(),
            name,
            pr_number,
            state,
            self.choice(TITLES),
            pr_url(name, pr_number),
            author,
        )

    def pr_file(self, _: int) -> tuple:
        return (
            self.choice(REPOS),
            self.randint(1, 2),
            self.one(*PATHS, PATHS[0], ".github/workflows/a.YML", "", None),
        )

    def own_pr(self) -> tuple[str, str]:
        name = self.one(*REPOS[3:9], REPOS[-4])
        return name, pr_url(name, self.randint(1, 3))

    def record(self, row_id: int) -> tuple:
        branch = self.one("audit/update-actions-1", "audit/pin-actions-to-sha-1")
        statuses = ["open", "open", "merged", "Draft"]
        return (
            row_id,
            *self.own_pr(),
            branch,
            self.one(self.time(), timestamp_at(-30)),
            self.choice(statuses),
        )

    def check(self, row_id: int) -> tuple:
        return (
            row_id,
            self.time(),
            self.own_pr()[1],
            self.one(True, False, None),
            self.one("open", "closed", None),
        )

    def tracker_line(self, row_id: int) -> tuple:
        url = self.one(
            *[self.own_pr()[1]] * 8,
            pr_url("a/b", 10**20),
            "https://other.example/a/b/pull/1",
        )
        date = self.one("2026-01-05", "2026-02-30", "2026-1-5", "")
        status = self.one("open", "merged", "Open", "")
        row = f"| {date} | x/y | [{self.one(url, 'see [1]')}]({url}) | {status} |"
        edge_cases = [
            f" \t|{date}|x|[a]({url})|\t{status}  |  ",
            row[:-2],
            f"| {date} | [a]({url})",
        ]
        edge_cases += [f"see {row}", "", "|---|"]
        return row_id * 2, self.one(
            *[row] * 6, f"{row} [b]({pr_url('c/d')}) |", *edge_cases
        )
