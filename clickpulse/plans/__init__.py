"""Ready-made queries of (spark, folder) over a folder of captured tables, with reference SQL where SQL states the result."""
