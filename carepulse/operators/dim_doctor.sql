SELECT * FROM int_doctors
