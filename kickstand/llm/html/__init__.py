"""Extract the main text of web pages with a recurrent labeller over text leaves (based on Leonhardt et al., 2020)."""
