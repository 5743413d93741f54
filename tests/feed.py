"""A generated league feed for load tests: a six-team double round-robin.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

CODE = "TST1"
SEASON = 501


def fixtures(n_teams: int = 6):
    """Circle-method double round-robin: (matchday, home, away)."""
    teams = list(range(1, n_teams + 1))
    rounds = []
    for r in range(n_teams - 1):
        pairs = [(teams[i], teams[n_teams - 1 - i]) for i in range(n_teams // 2)]
        rounds.append(pairs)
        teams = [teams[0]] + [teams[-1]] + teams[1:-1]
    out = []
    for r, pairs in enumerate(rounds, start=1):
        out += [(r, h, a) for h, a in pairs]
    for r, pairs in enumerate(rounds, start=n_teams):
        out += [(r, a, h) for h, a in pairs]
    return out


def match(mid, md, home, away, finished=True, updated="2026-08-20T10:00:00Z", current=3, extra=None):
    kickoff = dt.date(2026, 8, 1) + dt.timedelta(days=7 * (md - 1))
    m = {"id": mid, "matchday": md, "stage": "REGULAR_SEASON", "group": None,
         "status": "FINISHED" if finished else "TIMED",
         "utcDate": f"{kickoff.isoformat()}T14:00:00Z", "lastUpdated": updated,
         "season": {"id": SEASON, "startDate": "2026-08-01", "endDate": "2027-05-01", "currentMatchday": current},
         "homeTeam": {"id": home, "name": f"Team {home}"}, "awayTeam": {"id": away, "name": f"Team {away}"},
         "score": {"winner": "HOME_TEAM" if finished else None, "duration": "REGULAR",
                   "fullTime": {"home": 1 if finished else None, "away": 0 if finished else None},
                   "halfTime": {"home": 0 if finished else None, "away": 0 if finished else None}}}
    if extra:
        m.update(extra)
    return m


def season_matches(**kw):
    return [match(1000 + i, md, h, a, finished=md <= 3, **kw) for i, (md, h, a) in enumerate(fixtures())]


def matches_body(matches, count=None):
    return json.dumps({"filters": {"season": "2026"},
                       "resultSet": {"count": len(matches) if count is None else count},
                       "matches": matches})


def teams_body(n=6):
    teams = [{"id": t, "name": f"Team {t}", "shortName": f"T{t}", "tla": f"T{t:02d}", "lastUpdated": "x"}
             for t in range(1, n + 1)]
    return json.dumps({"count": n, "teams": teams})


def standings_body(lines_per_type=6, drop_team_id=False):
    def line(pos, team):
        ln = {"position": pos, "team": {"id": team, "name": f"Team {team}"}, "playedGames": 3, "won": 1,
              "draw": 0, "lost": 2, "points": 3, "goalsFor": 1, "goalsAgainst": 2, "goalDifference": -1}
        if drop_team_id and pos == 1:
            del ln["team"]["id"]
        return ln
    tables = [{"stage": "REGULAR_SEASON", "type": t, "group": None,
               "table": [line(p, p) for p in range(1, lines_per_type + 1)]} for t in ("TOTAL", "HOME", "AWAY")]
    return json.dumps({"season": {"id": SEASON, "currentMatchday": 3}, "standings": tables})


def landing_rows(day: str, bodies: dict[str, str], first_id: int = 1):
    """Rows of the landing table for one drop folder."""
    landed = dt.datetime.fromisoformat(f"{day} 03:00:00")
    return [(first_id + i, f"landing/{day}/b1/{name}", landed, body) for i, (name, body) in enumerate(bodies.items())]
