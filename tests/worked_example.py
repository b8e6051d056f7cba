"""Sample dataset of 16 training ratings and 8 test rows, small enough to verify by hand."""

STARS_BY_USER = {
    "u1": {"b1": 5, "b2": 3, "b3": 4},
    "u2": {"b1": 4, "b2": 2, "b3": 5, "b4": 1},
    "u3": {"b1": 1, "b2": 5, "b4": 4},
    "u4": {"b3": 2, "b4": 5},
    "u5": {"b5": 3},
    "u6": {"b6": 4},
    "u7": {"b6": 2, "b7": 5},
}

TRAIN_ROWS = [
    (user, *rating) for user, stars in STARS_BY_USER.items() for rating in stars.items()
]

TEST_ROWS = [
    ("u1", "b4", 2),
    ("u3", "b3", 2),
    ("u4", "b1", 1),
    ("u5", "b1", 4),
    ("u6", "b7", 5),
    ("u1", "b9", 4),
    ("u9", "b2", 3),
    ("u9", "b9", 5),
]
