"""Inputs and outputs: the raw feed, population, boundaries, input tables, snapshots, feed refresh and CSV sinks."""
