"""Spark jobs that turn a doubles federation's raw releases into ratings, rankings and team selections."""

__version__ = "1.0.0"
