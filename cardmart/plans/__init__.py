"""The build pipeline: raw files to staging, dimensions, fact, analysis and export, with checks at each stage."""
