"""Telling robots from people, on made-up visits."""

from rows import event, frame

from tagtrail.operators.robots import find_robots, without_robots


def _views(user, times):
    return [event("page_view", f"2024-01-01T{t}", user=user, params=[("page_location", f"/{i}")]) for i, t in enumerate(times)]


def test_each_sign(spark):
    rows = [
        *_views("fast", [f"10:00:{s:02d}" for s in range(30)]), event("scroll", "2024-01-01T10:00:40", user="fast"),
        *_views("almost fast", [f"10:00:{s:02d}" for s in range(31, 60)] + ["10:01:00"]), event("scroll", "2024-01-01T10:00:40", user="almost fast"),
        *_views("sleepless", [f"{h:02d}:30:00" for h in range(21)]),
        *_views("idle", [f"10:{m:02d}:00" for m in range(20)]),
        *_views("short", [f"10:{m:02d}:00" for m in range(19)]),
        *_views("repeated", ["10:00:00"]) * 40,
        *_views(None, [f"10:00:{s:02d}" for s in range(40)]),
    ]
    df = frame(spark, rows)
    robots = find_robots(df)
    assert {r.user_pseudo_id: tuple(r)[1:] for r in robots.collect()} == {
        "fast": (30, 1, 30, 1, 0, ["fast"]),
        "sleepless": (21, 0, 1, 21, 3, ["sleepless", "idle"]),
        "idle": (20, 0, 1, 1, 0, ["idle"]),
    }
    people = without_robots(df, robots)
    assert people.columns == df.columns
    assert {r[0] for r in people.select("user_pseudo_id").distinct().collect()} == {"almost fast", "short", "repeated", None}


def test_pace_by_time_of_day(spark):
    def visits(user, hours):
        days = [f"2024-01-{d:02d}T{h:02d}:00:00" for d in range(1, 10) for h in hours]
        return [event(name, at, user=user) for at in days for name in ("page_view", "scroll")]

    # Both view 36 pages; one of them never from 22:00 to 4:00.
    df = frame(spark, visits("even", [0, 6, 12, 18]) + visits("sleeps", [5, 11, 15, 21]))
    assert [(r.user_pseudo_id, r.quietest_six_hours, r.signs) for r in find_robots(df, rhythm_views=36).collect()] == [("even", 9, ["no_night"])]
    assert find_robots(df, rhythm_views=37).isEmpty()
