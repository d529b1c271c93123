SELECT * FROM comphet_reg_sv_coding
