SELECT * FROM branch_dim
