"""Random forests (Breiman 2001), trained as one global model or one model per person.

MLlib's forests are unsuitable here. They must fit in a single process, but a fully grown forest is
as large as its training data. They also lack an absolute-error split criterion, a minimum split
size and a limit on the number of leaves.
"""
