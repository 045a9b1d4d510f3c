"""Panel regressions and machine learning models of manager behaviour."""
