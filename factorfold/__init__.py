"""factorfold: factor and portfolio research on Spark DataFrames.

Tick prints become price bars, bars become return panels, panels feed
signals, ranked portfolios and performance statistics.  Every operator
takes and returns DataFrames and is expressed with built-in Spark SQL
functions, so Catalyst keeps filters at the Parquet scan and whole-stage
code generation runs the arithmetic.
"""

from factorfold.session import build_session, checkpoint_root, materialize

__all__ = ["build_session", "checkpoint_root", "materialize"]
