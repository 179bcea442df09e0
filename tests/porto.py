"""A synthetic, hand-written forecast payload and its expected output rows."""

PORTO = """{
  "city": {"name": "Porto", "unused": 1},
  "list": [
    {"dt": 1704078000, "main": {"temp": 288.71, "pressure": 1018}, "wind": {"speed": 3.4},
     "weather": [{"description": "light rain"}, {"description": "mist"}]},
    {"dt": 1704088800, "main": {"temp": 290, "pressure": 1019}, "wind": {"speed": 2},
     "weather": []},
    {"dt": 1704088800, "main": {"temp": 293.15, "pressure": 1020}, "wind": {"speed": 1.5},
     "weather": [{"description": "clear sky"}]},
    {"dt": 1704099600, "main": {"temp": 268.15},
     "weather": [{"description": "snow"}]}
  ]
}"""

PORTO_ROWS = [
    ("Porto", "2024-01-01 03:00:00", 15.56, 1018, 3.4, "light rain"),
    ("Porto", "2024-01-01 06:00:00", 16.85, 1019, 2.0, None),
    ("Porto", "2024-01-01 06:00:00", 20.0, 1020, 1.5, "clear sky"),
    ("Porto", "2024-01-01 09:00:00", -5.0, None, None, "snow"),
]
