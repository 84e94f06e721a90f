"""Relational operators over whole tables: stations, heatmaps, statistics, advice,
radius and name search, cleaning, history and quality."""
