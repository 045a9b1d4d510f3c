"""Graph jobs on manager, security and bipartite manager-security networks."""
