"""DataFrame logic for the supply domain, in which suppliers ship parts to projects."""
