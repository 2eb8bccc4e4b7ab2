"""Jobs: each reads tables from a folder, runs operators and returns a DataFrame.

Jobs that store results (report tables, compacted tables, stream sinks) write
under a fresh folder of the shared checkpoint folder unless given one.
"""
