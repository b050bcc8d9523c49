"""marquee: film-catalogue and audience-vote analytics on Spark DataFrames.

Batch jobs read typed copies of the title, people, credit and rating dumps and
compute genre counts, best-rated titles, filmographies, per-person top titles,
co-star lists, profiles, vote histograms and refreshed ratings.  Streaming jobs
read live votes and keep a time-partitioned vote log, sliding-window
leaderboards, trending titles and vote counters.

Every operator is a function from DataFrames to a DataFrame, so the same
definition serves batch and (where Spark allows it) streaming inputs.
"""

__version__ = "0.1.0"
