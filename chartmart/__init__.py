"""chartmart: a Spark warehouse and question library for daily ranked music charts.

Raw daily song and artist charts and their catalogues are staged, cleaned of
duplicate positions and side histories, resolved to one id per song, and
turned into weekly and lifespan facts with their dimensions.  Business
questions, data-quality checks and profiling lookups are DataFrame functions
over those layers, so that Catalyst plans each one end to end.
"""

__version__ = "0.1.0"
