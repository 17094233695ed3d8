"""Common given names by gender and script."""

from __future__ import annotations

GIVEN_NAMES = {
    ("female", "latin"): """
        Abigail Ada Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alessia Alexandra Alexis Alice Alicia Alina Alison Allison Alma
        Amanda Amber Amelia Amélie Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anke Ann Anna Anne Annette Annie
        Antonia Ashley Astrid Audrey Aurélie Ava Ayşe Barbara Beatrice Beatriz Becky Bernadette Bertha Beth Bethany Betty Beverly Birgit
        Bonnie Brenda Bridget Brigitte Brittany Camila Camille Candice Carla Carmen Carol Carolina Caroline Carolyn Carrie Cassandra
        Catalina Catherine Cathy Cecilia Céline Charlotte Cheryl Chiara Chloe Chloé Christina Christine Cindy Claire Clara Claudia
        Colleen Concepción Connie Consuelo Courtney Cristina Crystal Cynthia Daniela Danielle Deborah Debra Delphine Denise Diana Diane
        Dolores Donna Dora Doris Dorothy Ebony Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elise Eliza Elizabeth Ella Ellen Élodie
        Elsa Emilia Emily Emma Erica Erika Erin Esther Ethel Eva Evelyn Fatima Fatma Felicia Fernanda Fiona Frances Francesca Françoise
        Frieda Gabriela Gabriele Gabrielle Geneviève Gertrude Gina Giulia Gladys Gloria Greta Guadalupe Gudrun Hannah Hanna Heather Heidi
        Heike Helen Helena Helga Hélène Hilda Ida Ilse Ines Inès Inge Ingrid Irene Iris Irma Isabel Isabella Isabelle Jacqueline Jane
        Janet Janice Jasmine Jean Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyn Josefina Josephine Joyce Juana
        Judith Judy Julia Juliana Julie Juliette Jutta Karen Karin Katarzyna Kate Katherine Kathleen Kathryn Kathy Katie Katrin Kayla
        Kelly Kerstin Khadija Kim Kimberly Kirsten Kristen Kristin Lara Laura Lauren Laurence Léa Leah Lena Leslie Leticia Lillian Lina
        Linda Lisa Lois Lori Lorraine Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Madison Maja Małgorzata Manon Manuela Margaret
        Margarita Margot Marguerite Maria María Mariana Marie Marina Marion Marilyn Marisol Marjorie Marlene Marta Martha Martina Mary
        Mathilde Maureen Megan Melanie Melissa Mercedes Mia Michelle Mildred Miriam Molly Monica Monika Monique Nadia Nadine Nancy Naomi
        Natalia Natalie Nathalie Nicole Nina Nora Norma Olga Olivia Paola Pamela Patricia Paula Pauline Peggy Petra Phyllis Pilar
        Priscilla Priya Rachel Ramona Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosemary Roxanne Ruth Sabine Sabrina
        Sally Samantha Sandra Sara Sarah Shannon Sharon Sheila Shirley Silvia Simone Sofia Sofía Sonia Sophia Sophie Stacy Stefanie
        Stella Stephanie Stéphanie Sue Susan Susana Susanne Suzanne Sylvia Sylvie Tamara Tammy Tanja Tanya Tara Teresa Theresa Tiffany
        Tina Tracy Ulrike Ursula Valentina Valeria Valerie Valérie Vanessa Vera Veronica Véronique Victoria Viktoria Virginie Vivian
        Wanda Wendy Ximena Yolanda Yvette Yvonne Zoe Zoé
        Aditi Adaeze Ananya Anjali Ayumi Chiamaka Deepika Divya Eunji Haruka Huong Kavita Keiko Lakshmi Layla Leila Linh Mariam Maryam
        Meera Mei Minji Naoko Neha Ngozi Pooja Priyanka Sakura Siti Sunita Thuy Xiu Yasmin Ying Yoko Yuki Zainab""",
    ("male", "latin"): """
        Aaron Abdul Abdullah Abraham Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre
        Alfonso Alfred Alfredo Ali Allen Álvaro Amir Anders André Andreas Andrés Andrew Andrzej Andy Ángel Anthony Antoine Anton Antonio
        António Armando Arnold Arthur Arturo Axel Barry Bastian Ben Benjamin Benoît Bernard Bernd Bill Björn Bob Bobby Brad Bradley
        Brandon Brent Brian Bruce Bruno Bryan Calvin Carl Carlos Cédric César Charles Chris Christian Christoph Christophe Christopher
        Claude Clarence Clément Clifford Colin Corey Craig Cristian Curtis Damien Dan Daniel Danny Darren Dave David Dennis Derek Didier
        Diego Dieter Dirk Dmitri Dominic Dominik Donald Douglas Duncan Dustin Dylan Earl Eddie Edgar Eduardo Edward Edwin Elias Elijah
        Emil Emilio Emmanuel Enrique Eric Erich Erik Ernest Ernesto Ernst Esteban Ethan Étienne Eugene Evan Fabian Fabien Fabio Federico
        Felipe Felix Félix Fernando Finn Florian Francesco Francis Francisco Franck François Frank Franz Fred Frederick Frédéric Friedrich
        Fritz Gabriel Gary Geoffrey Georg George Georges Gerald Gerard Gérard Gerardo Gerhard Gilbert Gilles Giovanni Giuseppe Glenn
        Gonzalo Gordon Greg Gregory Guido Guillaume Guillermo Günter Gustav Gustavo Hannes Hans Harald Harold Harry Hassan Hector Héctor
        Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Iván Jack Jacob Jacques
        Jaime Jakob James Jamie Jan Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Jim Jimmy Joachim João Joaquín Joe Joel
        Joël Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen
        Justin Karl Keith Ken Kenneth Kevin Klaus Konrad Kurt Kyle Lars Larry Laurent Lawrence Leo Léo Leon Leonard Leonardo Leroy Liam
        Logan Lorenzo Louis Luc Luca Lucas Ludwig Luigi Luis Luís Lukas Lutz Maciej Magnus Manfred Manuel Marc Marcel Marco Marcos Marcus
        Mario Mark Markus Martin Marvin Mateo Mathieu Matteo Matthew Matthias Maurice Max Maxime Maximilian Melvin Michael Michał Michel
        Miguel Mike Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nick Nicolas Nicolás Niklas Noah
        Norbert Norman Olaf Oliver Olivier Omar Oscar Óscar Otto Pablo Paolo Pascal Patrick Paul Paulo Pavel Pedro Pete Peter Philip
        Philipp Philippe Phillip Pierre Piotr Rafael Rainer Rajesh Ralf Ralph Ramón Randy Raphaël Raúl Ray Raymond Rémi René Ricardo Richard
        Rick Robert Roberto Robin Rodrigo Roger Roland Rolf Roman Ronald Roy Rubén Rudolf Russell Ryan Salvador Sam Samuel Santiago Scott
        Sean Sebastian Sebastián Sébastien Sergio Seth Shane Shawn Simon Stefan Stefano Stephan Stéphane Stephen Steve Steven Stuart Sven
        Ted Terry Theo Theodore Théo Thierry Thomas Tim Timothy Tobias Todd Tom Tomás Tomasz Tony Travis Tyler Ulrich Uwe Valentin Victor
        Víctor Vincent Vladimir Volker Walter Warren Wayne Werner Wilhelm William Willie Wojciech Wolfgang Xavier Yannick Yusuf Yves
        Zachary
        Akira Amit Anil Arjun Bilal Chinedu Deepak Emeka Feng Hamza Hao Haruto Hiroshi Jian Jihoon Karim Kenji Khalid Kofi Kwame Lei
        Manoj Minh Minho Qiang Rahul Ramesh Ravi Rohan Sanjay Satoshi Suresh Takashi Tariq Tuan Tunde Vijay Vikram Wei Yong Youssef""",
    ("female", "cyrillic"): """
        Александра Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Василиса Вера Вероника Виктория Галина
        Дарья Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия
        Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Тамара Татьяна
        Ульяна Юлия Яна""",
    ("male", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артем Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин
        Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор
        Федор Эдуард Юрий Яков Ярослав""",
    ("female", "greek"): """
        Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Αντωνία Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ελευθερία Ευαγγελία
        Ζωή Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Μαρίνα Παναγιώτα Παρασκευή Σοφία Σταυρούλα Χριστίνα""",
    ("male", "greek"): """
        Αθανάσιος Αλέξανδρος Αναστάσιος Ανδρέας Αντώνιος Απόστολος Βασίλειος Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ελευθέριος
        Ευάγγελος Θεόδωρος Ιωάννης Κωνσταντίνος Κώστας Μιχαήλ Νικόλαος Νίκος Παναγιώτης Παύλος Πέτρος Σπυρίδων Σταύρος Στέφανος
        Χρήστος""",
}
